"""Removing personal data from texts, and the terms that would give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Blanking those is not
enough if a word next to them, such as a rare name, occurs with hardly anything else. So the corpus is
asked how much of an entity's information each term carries: the pointwise mutual information of the two,
as a share of the entity's own information content. In texts that contain the entity, terms above one
threshold are replaced by their class, and above a higher one removed.

Everything is built from Spark's own functions. Positions count characters from zero, ends excluded.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.common import broadcast_if_small, read_corpus, stored

#: What finds each kind. Long runs of letters or digits are passed over in one step, and what has too few
#: digits for its kind is not looked at further.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+(?=[0-9](?:[ ().-]*+[0-9]){9})[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)

#: Shares of an entity's information from which a term is generalised and removed.
GENERALISE, REMOVE = 0.6, 0.9
#: How likely a term and an entity may meet as often by chance.
MAX_CHANCE = 0.01
#: Hashes that are kept of a text to tell its near copies, and those of them that near copies are looked up by.
SKETCH, PROBES = 32, 8

#: Long texts are cut in blocks of so many characters, so that a place is found without counting from the start.
BLOCK = 1000

_BREAK = r"[^\p{L}\p{M}\p{N}]+"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each value of an array merged with all values before it.

    Every pass merges over twice the distance of the one before, so a million values take twenty passes.
    """
    def passes(values: Column) -> Column:
        distances = F.filter(F.array(*(F.lit(1 << i) for i in range(31))), lambda d: d < F.size(values))
        return F.aggregate(distances, values, lambda done, d: F.transform(
            done, lambda x, i: F.when(i >= d, merge(x, done[i - d])).otherwise(x)))

    return _bound(values, passes)


def located(text: Column, matches: Column, pattern: Column) -> Column:
    """``start, end, value`` of a pattern's ``matches``, from the lengths of what lies between them."""
    sizes = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"))
    ends = running(F.filter(sizes, lambda size: size.isNotNull()), Column.__add__)
    found = F.zip_with(ends, matches, lambda end, match: F.struct(
        (end - F.length(match)).alias("start"), end.alias("end"), match.alias("value")))
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,value:string>>"))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        # Luhn: from the right, every second digit doubled, its digits summed.
        figures = F.reverse(F.filter(F.split(digits, ""), lambda d: d != ""))
        summed = F.aggregate(
            F.transform(figures, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                        .otherwise(F.translate(d, "0123456789", "0246813579").cast("int"))), F.lit(0), lambda a, b: a + b)
        return F.when(F.length(digits).between(14, 19), summed % 10 == 0).otherwise(F.lit(False))
    return F.lit(True)


def find_entities(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``__found``: the personal data in each text, as ``start, rank, kind, end, value``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.withColumns({f"__{kind}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for kind, p in PATTERNS.items()})
    found = [_spans(text, kind, rank, pattern) for rank, (kind, pattern) in enumerate(PATTERNS.items())]
    return rows.withColumn("__found", F.array_sort(F.concat(*found))).drop(*(f"__{kind}" for kind in KINDS))


def _spans(text: Column, kind: str, rank: int, pattern: str) -> Column:
    return _ranked(F.filter(located(text, F.col(f"__{kind}"), F.lit(pattern)), lambda s: _valid(kind, s["value"])), kind, rank)


def _ranked(spans: Column, kind: str, rank: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def _words(text: Column) -> Column:
    return F.filter(F.array_distinct(F.split(F.lower(text), _BREAK)), lambda w: w != "")


def _entity(found: Column) -> Column:
    """``entity, related`` of a span: a name for its value, and one for the mail domain, the address block or
    the range of phone numbers that it belongs to."""
    kind, value = found["kind"], F.lower(found["value"])
    digits = F.regexp_replace(value, "[^0-9]", "")
    name = F.when(kind.isin("phone", "card"), digits).otherwise(value)
    wider = F.when(kind == "email", F.substring_index(value, "@", -1)).when(kind == "ip", F.substring_index(value, ".", 3)).when(
        kind == "phone", F.regexp_replace(digits, "....$", ""))
    return F.struct(F.concat(kind, F.lit(":"), name).alias("entity"), F.concat(kind, F.lit(":"), wider, F.lit("*")).alias("related"))


def _sketch(text: Column) -> Column:
    """The smallest hashes of the text's word pairs; near copies have most of them in common."""
    words = F.split(F.lower(text), _BREAK)
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))
    return F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH)


def _families(sketches: DataFrame) -> DataFrame:
    """``key, family`` for rows of ``key, sketch``: near copies get the same family."""
    probes = sketches.select("key", "sketch", F.explode(F.slice("sketch", 1, PROBES)).alias("probe"))
    first = stored(probes.groupBy("probe").agg(F.min(F.struct("key", "sketch")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("probe", "first"), "first-texts")
    alike = 2 * F.size(F.array_intersect("sketch", "first.sketch")) >= F.greatest(F.size("sketch"), F.size("first.sketch"))
    return probes.join(broadcast_if_small(first, 100_000), "probe", "left").groupBy("key").agg(
        F.coalesce(F.min(F.when(alike, F.col("first.key"))), F.col("key")).alias("family"))


def disclosing_terms(marked: DataFrame, texts: DataFrame, generalise: float = GENERALISE) -> DataFrame:
    """``key, term, disclosure`` for the terms that carry at least the share ``generalise`` of the information
    of an entity in the same text.

    ``marked`` has ``key, places, sketch`` for each row with entities, and its ``words`` outside them; ``texts`` holds all rows' ``text``.

    How likely an entity is beside a term is estimated from the other texts with the term, near copies left
    out, and one more text that has the entity as often as any. An entity that no other text has borrows from
    its related ones: the term tells their common part, and the entity is one among them. What may well have
    met by chance doesn't count.
    """
    total = float(max(texts.count(), 1))
    places = stored(marked.select("key", F.inline("places")), "places-of-entities")
    units = places.select("key", "entity", F.explode(F.array_compact(F.array("entity", "related"))).alias("unit"))
    sizes = stored(units.select("key", "unit", "entity").groupBy("unit", "entity").agg(
        F.count("*").alias("own"), F.min("key").alias("low"), F.max("key").alias("high")), "sizes-of-entities")
    # The least chance of the unit beside a term with which the term discloses one of its entities.
    needed = F.col("all") / F.col("own") * F.pow(F.col("own") / total, F.lit(1 - generalise))
    live = stored(sizes.groupBy("unit").agg(F.sum("own").alias("all"), F.max("own").alias("own"), F.min("low").alias("low"),
                                            F.max("high").alias("high"))
                  .where((F.col("low") < F.col("high")) & (F.col("own") < total) & (needed <= 1))
                  .select("unit", "all", needed.alias("needed")), "entities-in-several-texts")
    entities = stored(sizes.select("unit", "entity", "own").join(broadcast_if_small(live), "unit"), "common-entities")
    common = stored(units.join(broadcast_if_small(entities), ["unit", "entity"]).select("key", "unit", "own", "all", "needed")
                    .distinct(), "texts-of-entities")
    # Entities of exactly the same texts have the same figures beside every term, so they are counted as one.
    alike = stored(common.groupBy("unit", "all", "needed").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("key", "own")).alias("texts"), F.bit_xor(F.xxhash64("own", "key")).alias("again"))
        .select("unit", "all", "needed", F.md5(F.concat_ws(":", "all", "needed", "n", "texts", "again")).alias("group")), "like-entities")
    live = stored(alike.select(F.col("group").alias("unit"), "all", "needed").distinct(), "groups-of-entities")
    placed = stored(common.join(broadcast_if_small(alike.select("unit", "group")), "unit")
                    .select("key", F.col("group").alias("unit"), "own").distinct(), "texts-of-groups")
    keys = stored(placed.select("key").distinct(), "texts-with-common-entities")
    families = stored(_families(marked.join(broadcast_if_small(keys), "key", "left_semi").groupBy("key").agg(
        F.first("sketch").alias("sketch"))), "near-copies")
    near = placed.select("key", "unit").distinct().join(broadcast_if_small(families), "key", "left").select(
        "key", "unit", F.coalesce("family", "key").alias("family"))
    seen = marked.join(broadcast_if_small(near), "key").select("unit", "family", F.explode("words").alias("term"))
    pairs = seen.groupBy("unit", "term", "family").agg(F.count("*").alias("n")).groupBy("unit", "term").agg(
        F.sum("n").alias("both"), F.count("*").alias("families"))
    candidates = stored(pairs.where("families > 1"), "disclosure-candidates")
    terms = stored(candidates.select("term").distinct(), "candidate-terms")
    spread = (texts.select(F.explode(_words(F.col("text"))).alias("term"))
              .join(broadcast_if_small(terms), "term", "left_semi").groupBy("term").agg(F.count("*").alias("texts")))
    left_out, usual = F.col("both") / F.col("families"), F.col("all") / total
    both, texts_left = F.col("both") - left_out, F.col("texts") - left_out
    chance = (both + usual) / (texts_left + 1)
    # Chernoff's bound for a binomial count, as a logarithm.
    apart = texts_left - both
    luck = -both * F.log(both / texts_left / usual) - F.when(apart > 0, apart * F.log(apart / texts_left / (1 - usual))).otherwise(0.0)
    telling = stored(candidates.join(spread, "term").join(broadcast_if_small(live), "unit").withColumn("chance", chance)
                     .where((F.col("chance") >= F.col("needed")) & (luck <= math.log(MAX_CHANCE))).select("unit", "term", "chance", "all"), "telling-terms")
    # The words of a text stay where they are unless one of them discloses something.
    suspects = marked.select("key", F.explode("words").alias("term")).join(
        broadcast_if_small(stored(telling.select("term").distinct(), "telling-words")), "term", "left_semi").distinct()
    share = 1 - F.log(F.col("chance") * F.col("own") / F.col("all")) / F.log(F.col("own") / total)
    return (placed.join(suspects, "key").join(telling, ["unit", "term"])
            .groupBy("key", "term").agg(F.max(share).alias("disclosure")).where(F.col("disclosure") >= generalise))


def sanitise(docs: DataFrame, text_col: str = "text", generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """``docs`` with ``pii_spans`` (``start, rank, kind, end, value`` in order) and ``clean_text``.

    Kinds are those of ``PATTERNS``, ``term`` for generalised and ``removed`` for removed terms; terms never
    overlap other spans. Null texts count as empty and come back null. Repeated rows are treated alike. An
    empty table gives an empty result. Columns of ``docs`` that have the new names are replaced.
    """
    docs = docs.drop("pii_spans", "clean_text")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = find_entities(docs, text_col)
    key = F.sha2(text, 256)
    outside = _replaced(text, F.col("__found"), lambda s: F.lit(" "))
    marked = stored(found.where(F.size("__found") > 0).select(
        key.alias("key"), F.array_distinct(F.transform("__found", _entity)).alias("places"), _words(outside).alias("words"),
        _sketch(text).alias("sketch")), "texts-with-entities")
    terms = disclosing_terms(marked, docs.select(text.alias("text")), generalise).groupBy("key").agg(
        F.array_join(F.collect_list(F.when(F.col("disclosure") < remove, F.col("term"))), "|").alias("__some"),
        F.array_join(F.collect_list(F.when(F.col("disclosure") >= remove, F.col("term"))), "|").alias("__all"))
    terms = stored(terms.withColumnRenamed("key", "__key"), "terms-of-texts")

    # Texts without an entity match nothing, under keys that spread them evenly.
    own = F.when(F.size("__found") > 0, key).otherwise(F.xxhash64(text).cast("string"))
    joined = found.withColumn("__own", own).join(broadcast_if_small(terms, 100_000), F.col("__own") == F.col("__key"), "left")
    terms_found = []
    for rank, (kind, column) in enumerate((("term", "__some"), ("removed", "__all")), len(KINDS)):
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}\p{N}])(?:"), F.col(column), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
        places = located(text, F.regexp_extract_all(text, pattern, F.lit(0)), pattern)
        terms_found.append(F.when(F.length(column) > 0, _ranked(places, kind, rank)).otherwise(F.slice("__found", 1, 0)))
    marked_up = joined.withColumn("pii_spans", F.when(
        F.col("__key").isNotNull(), _free(F.concat("__found", *terms_found))).otherwise(F.col("__found")))
    return marked_up.withColumn("clean_text", F.when(F.col(text_col).isNotNull(), _replaced(text, F.col("pii_spans")))).select(
        *docs.columns, "pii_spans", "clean_text")


def _free(spans: Column) -> Column:
    """Spans in order, without the terms that overlap personal data."""
    def apart(spans: Column) -> Column:
        base = [F.transform(spans, lambda s: F.when(s["rank"] < len(KINDS), s[side])) for side in ("end", "start")]
        before = running(base[0], F.greatest)
        after = F.reverse(running(F.reverse(base[1]), F.least))
        placed = F.arrays_zip(spans.alias("span"), before.alias("before"), after.alias("after"))
        free = F.filter(placed, lambda p: (p["span"]["rank"] < len(KINDS)) | (
            F.coalesce(p["before"] <= p["span"]["start"], F.lit(True)) & F.coalesce(p["after"] >= p["span"]["end"], F.lit(True))))
        return F.transform(free, lambda p: p["span"])

    return _bound(F.array_sort(spans), apart)


def _label(s: Column) -> Column:
    """A span's class, nothing for removed terms."""
    term = F.when(s["value"].rlike("^[0-9]+$"), "[NUMBER]").when(s["value"].rlike(r"^\p{Lu}"), "[NAME]").otherwise("[TERM]")
    return F.when(s["kind"] == "removed", "").when(s["kind"] == "term", term).otherwise(
        F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))


def _replaced(text: Column, spans: Column, label: Callable[[Column], Column] = _label) -> Column:
    """The text with each span's label in its place; where spans overlap, the first one's."""
    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first, last = (start / BLOCK).cast("int"), (end / BLOCK).cast("int")
        around = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(around, (start % BLOCK).cast("int") + 1, (end - start).cast("int"))

    def pieces(blocks: Column) -> Column:
        # What is left after the last span comes as a piece without a span.
        done = F.concat(F.array(F.lit(0).cast("bigint")), running(F.transform(spans, lambda s: s["end"]), F.greatest))
        return F.zip_with(spans, done, lambda s, at: F.when(s.isNull(), cut(blocks, at, F.length(text).cast("bigint"))).when(
            s["start"] >= at, F.concat(cut(blocks, at, s["start"]), label(s))).otherwise(""))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(_bound(blocks, pieces), ""))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The personal data and disclosing terms of every document."""
    found = sanitise(read_corpus(spark, base_dir, "documents", "doc_id", "text"))
    base = F.filter("pii_spans", lambda s: s["rank"] < len(KINDS))
    return found.select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("pii_spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("bigint")
