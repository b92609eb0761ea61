"""Quality rules from robust estimates of what the texts of a language and source usually look like.

Six statistics of each text are transformed to a vector. For each language and source, the minimum
covariance determinant method finds centre and covariance from the three quarters of the vectors that
lie closest together, so that junk doesn't shift them. A text whose vector lies too far out, by its
Mahalanobis distance, is rejected. The estimates come from concentration steps, each of which is two
aggregations over all vectors: one finds each group's distance limit, the next sums what lies within.
Several starts take two steps each; the one with the smallest determinant goes on until it stops falling.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.common import SPACES, broadcast_if_small, read_corpus, slices, stored, utf8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

CORE = 0.75
#: The search ends when no group's determinant falls by more than this share.
TOLERANCE = 0.01
#: The largest distance that is kept. Texts are far from normally distributed, so it is well beyond the
#: usual limit for outliers; of the labelled texts, it keeps the good ones.
MAX_DISTANCE = 5.5
#: A source's estimates count as much as those of its language when it has so many texts, less with fewer, and
#: those of a language likewise beside those of all texts.
PRIOR_TEXTS = 50

#: The vector: logs of the words, of the share of different words, of the characters a word and of the
#: symbols a word, and the shares of lines and of words that are repeated. Next to each the least spread that
#: counts as usual; it is wide for the length, as long texts are no worse than short ones.
FEATURES = (
    ("log1p(n_words)", 1.0),
    ("ln((n_distinct + 1) / (n_words + 1))", 0.2),
    ("ln((word_chars + 1) / (n_words + 1))", 0.1),
    ("log1p(n_symbols / greatest(n_words, 1))", 0.05),
    ("n_dup_lines / greatest(n_lines, 1)", 0.1),
    ("n_repeat_words / greatest(n_words, 1)", 0.1),
)

_STATS = ("doc_id bigint, lang string, source string, n_words bigint, word_chars bigint, n_symbols bigint, "
          "n_dup_lines bigint, n_repeat_words bigint, n_lines bigint, n_distinct bigint")


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``size`` words that occurs at least twice."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    # Hashes only name the candidates; the words themselves decide.
    places: dict[tuple, list[int]] = {}
    for at in np.flatnonzero(np.isin(windows, again)).tolist():
        places.setdefault(tuple(words[at:at + size]), []).append(at)
    covered = np.zeros(len(words), bool)
    for found in places.values():
        if len(found) > 1:
            for at in found:
                covered[at:at + size] = True
    return int(covered.sum())


def _measure(batches):
    for batch in slices(batches):
        rows = []
        for text in utf8(batch.column(3)):
            words = text.split()
            lines = [line for line in text.split(b"\n") if line.strip()]
            spaces = len(text) - len(text.translate(None, SPACES))
            symbols = len(text) - len(text.translate(None, b"#*$%&|<>"))
            rows.append((len(words), spaces, symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines),
                         len(set(words))))
        n_words, spaces, *others = (pa.array(column, pa.int64()) for column in zip(*rows))
        characters = pc.fill_null(pc.utf8_length(batch.column(3)), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], n_words, pc.subtract(characters, spaces), *others],
            names=[column.split()[0] for column in _STATS.split(", ")])


def _squared_distance() -> Column:
    """The squared Mahalanobis distance of x to the joined ``centre`` by ``inverse``, row by row."""
    p = len(FEATURES)
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(p)]
    return reduce(Column.__add__, (F.col("inverse")[i * p + j] * off[i] * off[j] for i in range(p) for j in range(p)))


def _estimate(sums: DataFrame) -> DataFrame:
    """Centre, inverse covariance and the log of its determinant for each group and start, from the count, sums
    and sums of products."""
    p = len(FEATURES)
    floor = np.diag([spread ** 2 for _, spread in FEATURES])

    def invert(batches):
        for batch in batches:
            rows = []
            for group, start, n, s, q in batch[["grp", "start", "n", "s", "q"]].itertuples(index=False):
                centre = np.asarray(s) / n
                spread = np.asarray(q).reshape(p, p) / n - np.outer(centre, centre) + floor
                rows.append((group, start, centre, np.linalg.inv(spread).ravel(), np.linalg.slogdet(spread)[1]))
            yield pd.DataFrame(rows, columns=["grp", "start", "centre", "inverse", "size"])

    return sums.mapInPandas(invert, "grp string, start int, centre array<double>, inverse array<double>, size double")


def _starts(vectors: DataFrame) -> DataFrame:
    """Where the search begins in each group: at the medians, the lower and the upper quartiles."""
    p = len(FEATURES)
    quartiles = vectors.groupBy("grp").agg(*(
        F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(p)))
    variance = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + spread ** 2
                for i, (_, spread) in enumerate(FEATURES)]
    inverse = F.array(*(1 / variance[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p)))
    centres = F.array(*(F.array(*(F.col(f"q{i}")[q] for i in range(p))) for q in (1, 0, 2)))
    return quartiles.select("grp", inverse.alias("inverse"), F.posexplode(centres).alias("start", "centre"))


def _measured(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    return vectors.join(broadcast_if_small(estimates), "grp").select("grp", "start", "x", _squared_distance().alias("d2"))


def _concentrated(vectors: DataFrame, estimates: DataFrame, core: float) -> DataFrame:
    """New estimates from the share ``core`` of each group's vectors that lies closest by the old ones."""
    p = len(FEATURES)
    measured = _measured(vectors, estimates)
    limits = stored(measured.groupBy("grp", "start").agg(F.percentile_approx("d2", core, 1000).alias("limit")), "limits")
    near = measured.join(broadcast_if_small(limits), ["grp", "start"]).where("d2 <= limit")
    return stored(_estimate(near.groupBy("grp", "start").agg(
        F.count("*").alias("n"), F.array(*(F.sum(F.col("x")[i]) for i in range(p))).alias("s"),
        F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(p) for j in range(p))).alias("q"))), "estimates")


def _smallest(estimates: DataFrame) -> DataFrame:
    """Each group's estimates with the smallest determinant."""
    best = F.min_by(F.struct("start", "centre", "inverse", "size"), F.struct("size", "start"))
    return stored(estimates.groupBy("grp").agg(best.alias("best")).select("grp", "best.*"), "smallest-determinants")


def robust_estimates(vectors: DataFrame, core: float = CORE, tolerance: float = TOLERANCE) -> DataFrame:
    """For each ``grp`` of the vectors ``x``: ``centre``, ``inverse`` covariance and ``median`` squared
    distance."""
    found = stored(_starts(vectors), "starts")
    for _ in range(2):
        found = _concentrated(vectors, found, core)
    found = _smallest(found)
    while True:
        closer = _concentrated(vectors, found, core)
        fall = found.join(closer.select("grp", F.col("size").alias("next")), "grp").agg(F.max(F.col("size") - F.col("next"))).first()[0]
        found = _smallest(found.unionByName(closer))
        if fall is None or not fall > tolerance:
            break
    medians = _measured(vectors, found).groupBy("grp").agg(F.percentile_approx("d2", 0.5, 1000).alias("median"))
    return stored(found.join(medians, "grp").select("grp", "centre", "inverse", "median"), "estimates")


def _lean(sources: DataFrame, estimates: DataFrame, sizes: DataFrame, prior: int) -> DataFrame:
    """Each source's estimates mixed with those of its language, and these with those of all texts.

    Inverse covariances are mixed, so that a few scattered texts can't widen what counts as usual.
    """
    def mix(batches):
        for batch in batches:
            rows = []
            for group, found in batch[["grp", "found"]].itertuples(index=False):
                mixed = None
                for level in sorted(found, key=lambda level: level["level"]):
                    own = np.asarray(level["centre"]), np.asarray(level["inverse"]), level["median"]
                    weight = level["n"] / (level["n"] + prior)
                    mixed = own if mixed is None else tuple(weight * a + (1 - weight) * b for a, b in zip(own, mixed))
                rows.append((group, *mixed))
            yield pd.DataFrame(rows, columns=["grp", "centre", "inverse", "median"])

    levels = sources.select(F.col("grp").alias("source"), F.posexplode("levels").alias("level", "grp"))
    known = levels.join(estimates, "grp").join(sizes.withColumnRenamed("count", "n"), "grp")
    found = F.collect_list(F.struct("level", "centre", "inverse", "median", "n")).alias("found")
    return known.groupBy(F.col("source").alias("grp")).agg(found).mapInPandas(
        mix, "grp string, centre array<double>, inverse array<double>, median double")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source", max_distance: float = MAX_DISTANCE, prior: int = PRIOR_TEXTS) -> DataFrame:
    """For each row: ``doc_id``, its statistics, ``base_failed``, ``distance`` and ``kept``.

    Texts with under ``MIN_WORDS`` words, or too many in repeated passages, fail the base rules. Of the
    others, those that lie too far out in their group are rejected as well. Null texts count as empty;
    null languages and sources form groups of their own. The fewer texts a group has, the more its estimates
    lean on those of its language and of all texts. An empty table gives an empty result. Other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint"), F.col(lang_col).cast("string"), F.col(source_col).cast("string"),
                       F.col(text_col).cast("string"))
    stats = stored(rows.mapInArrow(_measure, _STATS), "text-statistics").withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"))

    x = F.array(*(F.expr(f"cast({feature} as double)") for feature, _ in FEATURES)).alias("x")
    placed = stats.select("*", F.expr("to_json(struct(lang, source))").alias("grp"), x)
    levels = F.array(F.lit(""), F.expr("to_json(struct(lang))"), F.col("grp"))
    vectors = stored(placed.where("not base_failed").select(F.explode(levels).alias("grp"), "x"), "vectors")
    sources = placed.where("not base_failed").select("grp", levels.alias("levels")).distinct()
    estimates = stored(_lean(sources, robust_estimates(vectors), vectors.groupBy("grp").count(), prior), "group-estimates")
    # Scaled down if the median lies beyond that of normal vectors, never up.
    p = len(FEATURES)
    usual = p * (1 - 2 / (9 * p)) ** 3
    distance = F.sqrt(_squared_distance() / F.greatest(F.col("median") / usual, F.lit(1.0)))
    near = F.coalesce(F.col("distance") <= max_distance, F.lit(True))
    return placed.join(broadcast_if_small(estimates), "grp", "left").withColumn("distance", distance).select(
        *stats.columns, "distance", (~F.col("base_failed") & near).alias("kept"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
              source_col: str = "source") -> DataFrame:
    """``docs`` without the rows that the rules reject; columns stay as they are.

    Each row is judged by itself, whether or not others share its id.
    """
    seen = [F.col(name).cast("string") for name in (id_col, text_col, lang_col, source_col)]
    row = F.xxhash64(*seen, *(value.isNull() for value in seen))
    rejected = stored(judge(docs.withColumn("__row", row), "__row", text_col, lang_col, source_col).where("not kept")
                      .select(F.col("doc_id").alias("__rejected")), "rejected")
    return docs.withColumn("__row", row).join(broadcast_if_small(rejected), F.col("__row") == F.col("__rejected"), "left_anti").drop("__row")


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text statistics and the rules' verdict."""
    return judge(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
