"""Dealing documents to shards that are alike in bytes, tokens and rows at once.

Equal texts form a group, and groups are the items of a vector bin packing: each has a share of all bytes,
tokens and rows. The largest items go first, each to the shard where the dot product of its shares with the
capacity left is highest. So that their number is bounded however many documents there are, small groups are
bundled by a hash of their text, and a group with more than a bundle's share is split by a hash of its ids.
Only the items' sizes reach Spark's driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.common import read_corpus, stored

SHARDS = 40
#: Bundles of small groups to a shard. A shard's size differs from the mean by about a bundle at most.
BUNDLES = 256
#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16
#: Rows that are numbered in one window.
WINDOW_ROWS = 200_000

SIZES = ["bytes", "tokens", "rows"]
#: What each size counts for in the dot product. Rows even out with the many small items that come last.
WEIGHTS = np.array([1, 1, 0.05])
#: A word, or any other visible character: close to what tokenizers count, at a fraction of the time.
TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]"


def stored_size(text: Column) -> Column:
    """Bytes of a row with this text; null has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint")


def place_items(shares: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, given its share of each total. Items of equal size are placed in their order."""
    left = np.full((shards, shares.shape[1]), 1 / shards)
    placed = np.zeros(len(shares), dtype=np.int32)
    weighted = shares * WEIGHTS
    for item in np.argsort(-weighted.sum(axis=1), kind="stable"):
        shard = placed[item] = np.argmax(left @ weighted[item])
        left[shard] -= shares[item]
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                  tokens: Column | None = None, bundles: int = BUNDLES) -> DataFrame:
    """``docs`` with ``shard``, from 0, and ``slot``, the row's place in its shard, gapless from 0.

    ``tokens`` is the number of a row's tokens; without it, words and punctuation marks are counted. Null
    texts count as empty. Rows with a null or repeated id are dealt like all others; rows that are equal in id
    and text share a shard. A text is never split, so one that is longer than a shard's share makes its shard
    larger. Columns that are named ``shard`` or ``slot`` already are replaced. An empty table gives an empty
    result.
    """
    spark, items = docs.sparkSession, shards * bundles
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    number = F.regexp_count(text, F.lit(TOKEN)) if tokens is None else F.coalesce(tokens, F.lit(0))
    group, member = F.unhex(F.sha2(text, 256)).alias("group"), F.xxhash64(F.lit(0), F.col(id_col)).alias("member")
    rows = stored(docs.select(group, member, stored_size(F.col(text_col)).alias("bytes"),
                              number.cast("bigint").alias("tokens"), F.lit(1).cast("bigint").alias("rows")), "sizes")
    totals = rows.agg(*(F.sum(size).alias(size) for size in SIZES)).first()
    if not totals["rows"]:
        return docs.drop("shard", "slot").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("bigint")})

    # At most ``items`` groups have more than a bundle's share of one total, so their table is bounded.
    share = F.greatest(*(F.col(size) / max(totals[size], 1) for size in SIZES))
    groups = rows.groupBy("group").agg(*(F.sum(size).alias(size) for size in SIZES))
    large = stored(groups.select("group", F.least(F.ceil(share * items), "rows").alias("parts")).where(share * items > 1)
                   .select("group", "parts", F.xxhash64("group").alias("name")), "large-groups")

    def with_item(table: DataFrame) -> DataFrame:
        bundle = F.pmod(F.xxhash64(F.lit(1), "group"), F.lit(items))
        return (table.join(F.broadcast(large), "group", "left")
                .withColumn("item", F.when(F.col("parts").isNull(), F.struct(F.lit(None).cast("bigint").alias("name"), bundle.alias("part")))
                            .otherwise(F.struct("name", F.pmod("member", "parts").alias("part")))).drop("parts", "name"))

    sizes = with_item(rows).groupBy("item").agg(*(F.sum(size).alias(size) for size in SIZES)).orderBy("item").toPandas()
    shares = sizes[SIZES].to_numpy(dtype=float) / [max(totals[size], 1) for size in SIZES]
    named = [(row["name"], row["part"], int(shard)) for row, shard in zip(sizes["item"], place_items(shares, shards))]
    places = F.broadcast(spark.createDataFrame(named, "name bigint, part bigint, shard int")
                         .select(F.struct("name", "part").alias("place"), "shard"))

    def with_shard(table: DataFrame) -> DataFrame:
        cells = 1 + totals["rows"] // (shards * WINDOW_ROWS)
        return (with_item(table).join(places, F.col("item").eqNullSafe(F.col("place"))).drop("place", "item")
                .withColumn("cell", F.pmod(F.xxhash64("member", "group"), F.lit(cells))))

    # Rows are numbered within cells of a shard, after the rows of the cells before.
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = with_shard(rows).groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    row = F.struct(*(c for c in docs.columns if c not in ("shard", "slot"))).alias("row")
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("member", "group")) - 1
    return (with_shard(docs.select(row, group, member)).withColumn("place", place)
            .join(F.broadcast(starts), ["shard", "cell"])
            .select("row.*", "shard", (F.col("start") + F.col("place")).alias("slot")))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and its place there; shards are near equal in bytes."""
    docs = read_corpus(spark, base_dir, "documents", "doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    sized = docs.withColumns({"size": stored_size(F.col("text")), "text_crc32": F.crc32(text)})
    return assign_shards(sized).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard"))
