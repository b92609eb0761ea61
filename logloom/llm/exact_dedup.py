"""Exact deduplication by merging sorted digest runs in a tree.

Texts count as equal when they are identical without white space. Every input partition makes one
run. Before runs leave their tasks, each digest is reduced to its best row and the number of rows. They
are then merged ``fan_in`` at a time until one is left. A merge task gets the rows of neighbouring runs for its share
of the digests, sorted by digest, and keeps one row for each. However many copies a text has, a merge
therefore sees at most ``fan_in`` rows of it, and no task ever holds a group's members.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.common import SPACES, broadcast_if_small, read_corpus, slices, stored, utf8

FAN_IN = 8

_DIGESTS = "id bigint, n_chars bigint, digest binary, n_bytes bigint, run int, row bigint"
_BEST = "struct(-n_chars as longer, id, row)"


def _digest(batches):
    run, row = TaskContext.get().partitionId(), 0
    for batch in slices(batches):
        texts = [text.translate(None, SPACES) for text in utf8(batch.column(1))]
        n = len(texts)
        yield pa.RecordBatch.from_arrays([
            batch.column(0).cast(pa.int64()),
            pc.fill_null(pc.utf8_length(batch.column(1)), 0).cast(pa.int64()),
            pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
            pa.array(map(len, texts), pa.int64()),
            pa.array([run] * n, pa.int32()),
            pa.array(range((run << 40) + row, (run << 40) + row + n), pa.int64()),
        ], names=["id", "n_chars", "digest", "n_bytes", "run", "row"])
        row += n


def merge_runs(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row for each digest: ``digest, n_bytes, best, size``, merged over all runs.

    Digests only match if the numbers of bytes behind them match as well.
    """
    last = digests.agg(F.max("run")).first()[0] or 0
    runs = digests.select("run", "digest", "n_bytes", F.expr(_BEST).alias("best"), F.lit(1).alias("size"))
    merged = False
    while last or not merged:
        last, merged = last // fan_in, True
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                .groupBy("run", "digest", "n_bytes")
                .agg(F.min("best").alias("best"), F.sum("size").alias("size")))
    return runs.select("digest", "n_bytes", "best", "size")


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    fan_in: int = FAN_IN) -> DataFrame:
    """For each row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts, the row with the most characters stays, then the one with the smallest id. Of
    rows that also share the id, exactly one stays. Null texts count as empty, and all texts without
    words are equal. A null id sorts before the others. An empty table gives an empty result. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    digests = stored(rows.mapInArrow(_digest, _DIGESTS), "digests")
    groups = stored(merge_runs(digests, fan_in).where("size > 1"), "digest-groups")
    best = groups.select("digest", "n_bytes", "size", F.col("best.id").alias("best_id"),
                         F.col("best.row").alias("best_row"))
    alone = F.col("size").isNull()
    return digests.join(best, ["digest", "n_bytes"], "left").select(
        F.col("id").alias("doc_id"),
        F.when(alone, F.col("id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("best_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts; all columns stay as they are."""
    found = stored(find_duplicates(docs, id_col, text_col)
                   .select("doc_id", "kept", F.expr("unhex(text_sha256)").alias("digest")), "duplicates")
    # Rows with equal ids can only be told apart by their texts.
    mixed = found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    if mixed.isEmpty():
        dropped = found.where("not kept").select(F.col("doc_id").alias("__id"))
        return docs.join(broadcast_if_small(dropped), F.col(id_col).eqNullSafe(F.col("__id")), "left_anti")
    kept = found.where("kept").select(F.col("doc_id").alias("__id"), F.col("digest").alias("__kept"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = docs.withColumn("__digest", F.unhex(F.sha2(F.regexp_replace(text, r"[ \t-\r]+", ""), 256)))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__digest") == F.col("__kept"))
    first = Window.partitionBy("__digest").orderBy(F.length(text).desc())
    return (marked.join(kept, same, "left_semi").withColumn("__n", F.row_number().over(first))
            .where("__n = 1").drop("__n", "__digest"))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    return find_duplicates(read_corpus(spark, base_dir, "documents", "doc_id", "text"))
