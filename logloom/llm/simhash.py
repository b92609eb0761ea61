"""Near-duplicate search over 64-bit SimHash fingerprints by multi-index hashing.

A fingerprint is cut into segments. If two fingerprints differ in at most ``max_bits`` bits, the
pigeonhole principle bounds the bits in which at least one segment differs. So each fingerprint asks
the table of every segment for all values within that small distance, and the few matches are
verified over all 64 bits. Equal fingerprints are one row throughout, so a group of exact copies
costs no more than one document.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.common import broadcast_if_small, read_corpus, slices, stored, utf8
from logloom.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 2
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text in UTF-8, A-Z lower-cased; 0 without words.

    Bit i is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = [xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles]
    hashes = hashes or [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = np.array(hashes[start:start + 65536], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` for each row, the fingerprint as a signed long. Null texts count as empty."""
    def compute(batches):
        for batch in slices(batches):
            found = np.array([fingerprint(text, shingle_words) for text in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return rows.mapInArrow(compute, "doc_id bigint, fp bigint")


def _segments(max_bits: int, segments: int) -> list[tuple[int, int, int]]:
    """Each segment's lowest bit, width and the distance within which it is searched.

    With max_bits = a * segments + b, differences over more than a bits in the first b + 1 segments
    and over more than a - 1 bits in the others would add up to more than max_bits.
    """
    a, b = divmod(max_bits, segments)
    edges = [64 * i // segments for i in range(segments + 1)]
    return [(edges[i], edges[i + 1] - edges[i], a if i <= b else a - 1) for i in range(segments)
            if i <= b or a > 0]


def _keys(number: int, low: int, width: int, radius: int) -> tuple[Column, Column]:
    """A segment's key in the table of its kind, and the keys to ask for within ``radius`` bits."""
    value = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1).cast("bigint"))
    flips = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]
    ball = F.transform(F.array(*(F.lit(f).cast("bigint") for f in flips)), lambda f: value.bitwiseXOR(f))

    def keyed(v: Column) -> Column:
        return v.bitwiseXOR(F.lit(number << 58).cast("bigint"))  # segments use the bits below

    # Of two different values, only the larger one has to look for the other.
    return keyed(value), F.transform(F.filter(ball, lambda v: v <= value), keyed)


def similar_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``src, dst`` of the distinct ``fp`` values that differ in at most ``max_bits`` bits."""
    entries, probes = [], []
    for number, (low, width, radius) in enumerate(_segments(max_bits, segments)):
        entry, ball = _keys(number, low, width, radius)
        entries.append(entry)
        probes.append(ball)
    table = distinct.select(F.col("fp").alias("dst"), F.explode(F.array(*entries)).alias("key"))
    asked = distinct.select(F.col("fp").alias("src"), F.explode(F.concat(*probes)).alias("key"))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))).between(1, max_bits)
    return asked.join(table, "key").where(near).select("src", "dst")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    segments: int = SEGMENTS) -> DataFrame:
    """For each row: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id that links lead to, the document's own included. Texts without
    words have fingerprint zero and are linked like any others. Rows with a null id take part and get
    their component's id, which is null if no member has one. An empty table gives an empty result.
    Other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")),
                      "distinct-fingerprints")
    labels = connected_components(similar_fingerprints(distinct.select("fp"), max_bits, segments))
    linked = distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", "n", F.coalesce("component", "fp").alias("component"), F.col("component").isNotNull().alias("linked"))
    smallest = linked.where("linked").groupBy("component").agg(F.min("first_id").alias("component_id"))
    # A fingerprint that only one document has needs no lookup unless it is linked.
    shared = stored(linked.where("linked or n > 1").join(smallest, "component", "left")
                    .select("fp", F.coalesce("component_id", "first_id").alias("component_id")), "components")
    return prints.join(broadcast_if_small(shared), "fp", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the document of the smallest id left of each group; columns stay as they are.

    Rows with a null id cannot be told apart and stay.
    """
    dropped = stored(near_duplicates(docs, id_col, text_col).where("component_id < doc_id")
                     .select(F.col("doc_id").alias("__id")), "near-duplicates")
    return docs.join(broadcast_if_small(dropped), F.col(id_col) == F.col("__id"), "left_anti")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicates(read_corpus(spark, base_dir, "documents", "doc_id", "text"))
