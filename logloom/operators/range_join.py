"""Range (interval) join: match each point to every range with ``lo <= point <= hi``.

Spark plans a bare ``BETWEEN`` join as a nested loop. Here each range is given one row per address
block it touches (``explode(sequence(lo >> k, hi >> k))``) and the join becomes an equi-join on the
point's block plus the original ``BETWEEN``. A point lies in exactly one block, so the result equals
the plain theta join - overlaps still multiply rows and left-join misses still appear once with NULLs -
without any de-duplication.

The block width ``k`` is chosen from the ranges themselves: the smallest candidate whose exploded
row count stays under a budget, so a few very wide ranges cannot blow up the build side. The build
side is broadcast only when that exact count is under ``broadcast_rows``; otherwise both sides
shuffle on the block and AQE splits skewed blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BITS = (16, 20, 24, 28, 32, 40, 48, 56, 62)
DEFAULT_EXPLODE_BUDGET = 4_000_000
DEFAULT_BROADCAST_ROWS = 2_000_000

_BLOCK = "__rj_block"
_POINT_BLOCK = "__rj_point_block"


@dataclass(frozen=True)
class BlockPlan:
    bits: int
    build_rows: int


_PLANS: dict[tuple, BlockPlan] = {}


def _snapshot(spark, ranges: DataFrame, lo: str, hi: str, budget: int) -> tuple | None:
    """Identity of the ranges' content: the plan's semantic hash plus every input file's length and
    modification time. None when the ranges do not come from files alone."""
    files = ranges.inputFiles()
    if not files:
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        stamps.append((f, status.getLen(), status.getModificationTime()))
    return (ranges.select(lo, hi)._jdf.semanticHash(), lo, hi, budget, tuple(stamps))


def plan_blocks(ranges: DataFrame, lo: str, hi: str,
                budget: int = DEFAULT_EXPLODE_BUDGET) -> BlockPlan:
    """Pick the block width from one small aggregate over the (valid) ranges.

    Rule files change rarely while many queries join against them, so the plan is remembered per
    snapshot of the ranges' input files (path, length, modification time) and plan; a changed file
    is planned again.
    """
    key = _snapshot(ranges.sparkSession, ranges, lo, hi, budget)
    if key is not None and key in _PLANS:
        return _PLANS[key]
    plan = _plan_blocks(ranges, lo, hi, budget)
    if key is not None:
        _PLANS[key] = plan
    return plan


def _plan_blocks(ranges: DataFrame, lo: str, hi: str, budget: int) -> BlockPlan:
    valid = ranges.where(F.col(lo) <= F.col(hi))
    sums = [F.try_sum(F.shiftright(hi, k) - F.shiftright(lo, k) + 1).alias(f"k{k}")
            for k in CANDIDATE_BITS]
    row = valid.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    if row["n"] == 0:
        return BlockPlan(CANDIDATE_BITS[0], 0)
    for k in CANDIDATE_BITS:
        rows = row[f"k{k}"]  # NULL means the sum overflowed
        if rows is not None and rows <= budget:
            return BlockPlan(k, int(rows))
    widest = row[f"k{CANDIDATE_BITS[-1]}"]
    return BlockPlan(CANDIDATE_BITS[-1], int(widest) if widest is not None else 2 ** 62)


def explode_ranges(ranges: DataFrame, lo: str, hi: str, bits: int) -> DataFrame:
    """One row per (range, block); reversed and NULL ranges can never match and are dropped."""
    return (ranges
            .where(F.col(lo) <= F.col(hi))
            .withColumn(_BLOCK, F.explode(F.sequence(F.shiftright(lo, bits), F.shiftright(hi, bits)))))


def range_join(points: DataFrame, ranges: DataFrame, point: str, lo: str, hi: str,
               how: str = "left", plan: BlockPlan | None = None,
               broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``points`` to every row of ``ranges`` whose ``[lo, hi]`` holds ``point``.

    ``how`` is ``"left"`` (misses kept once, range columns NULL) or ``"inner"``. Column names of the
    two sides must not clash. The output has the points' columns followed by the ranges' columns.
    """
    if how not in ("left", "inner"):
        raise ValueError("range_join supports how='left' or how='inner'")
    plan = plan or plan_blocks(ranges, lo, hi)
    build = explode_ranges(ranges, lo, hi, plan.bits)
    if plan.build_rows <= broadcast_rows:
        build = F.broadcast(build)
    probe = points.withColumn(_POINT_BLOCK, F.shiftright(point, plan.bits))
    cond = (F.col(_POINT_BLOCK) == F.col(_BLOCK)) & F.col(point).between(F.col(lo), F.col(hi))
    return probe.join(build, cond, how).drop(_POINT_BLOCK, _BLOCK)


def range_anti_join(points: DataFrame, ranges: DataFrame, point: str, lo: str, hi: str,
                    plan: BlockPlan | None = None,
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Points that fall in no range (NULL points included)."""
    plan = plan or plan_blocks(ranges, lo, hi)
    build = explode_ranges(ranges, lo, hi, plan.bits).select(lo, hi, _BLOCK)
    if plan.build_rows <= broadcast_rows:
        build = F.broadcast(build)
    probe = points.withColumn(_POINT_BLOCK, F.shiftright(point, plan.bits))
    cond = (F.col(_POINT_BLOCK) == F.col(_BLOCK)) & F.col(point).between(F.col(lo), F.col(hi))
    return probe.join(build, cond, "left_anti").drop(_POINT_BLOCK)


def merge_ranges(ranges: DataFrame, keys: list[str], lo: str, hi: str) -> DataFrame:
    """The union of each key's ranges (both bounds included) as ranges that don't overlap: ``keys, lo, hi``.

    A sweep over the ranges by their start: one that starts after all earlier ones have ended opens a new range. A
    range with its bounds reversed holds nothing and is left out.
    """
    sweep = Window.partitionBy(*keys).orderBy(lo, hi)
    reached = F.max(hi).over(sweep.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reached.isNull() | (F.col(lo) > reached)).cast("int")
    marked = ranges.where(F.col(lo) <= F.col(hi)).select(*keys, lo, hi, opens.alias("__opens"))
    return (marked.withColumn("__n", F.sum("__opens").over(sweep.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "__n").agg(F.min(lo).alias(lo), F.max(hi).alias(hi)).drop("__n"))
