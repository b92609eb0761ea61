"""The trie of conversation beginnings: which conversations share how many first turns.

Each beginning gets a digest. Most beginnings belong to one conversation only, and a count-min sketch of all digests
shows it: the sketch never counts too low, so an estimate of one is a proof. Such beginnings are nodes by
themselves and are returned from where they are. Only those that may be shared are shuffled and grouped exactly.

Sums over a subtree need no walk through the trie. Every node counts for its smallest conversation, whose own
beginnings are exactly the nodes above it. So a node's sum is that of its conversations' totals, less what its
smallest conversation has further up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import slices, stored
from logloom.llm.turns import NO_ID, ordered_turns, original_id

#: Counters for each beginning, in each of the sketch's two rows, and the most that a row may have. What tasks
#: get of them is one bit each: whether they went beyond one.
SPARE, MAX_COUNTERS = 8, 1 << 27
CHUNK_BITS = 16
#: Digests that a task counts before it passes the counts on.
COUNTED_TOGETHER = 1 << 20

#: A digest is two sums of (hash of a turn) * BASE ** (its position) modulo a prime. So it can be continued where a
#: conversation goes on in another partition. Products of two such numbers have at most 36 digits.
PRIME = 999_999_999_999_999_989
BASES = {"a": 736_338_717_607_273_621, "b": 381_906_572_648_117_951}

NOTHING = hashlib.sha256(b"").hexdigest()

_TURNS = {"conv_id": pa.int64(), "part": pa.int32(), "depth": pa.int64(), "a": pa.int64(), "b": pa.int64(),
          "above_a": pa.int64(), "above_b": pa.int64(), "size": pa.int64(), "last": pa.bool_()}
_BITS = {"line": pa.int32(), "chunk": pa.int32(), "once": pa.binary(), "more": pa.binary()}
_SQL = {pa.int64(): "bigint", pa.int32(): "int", pa.bool_(): "boolean", pa.binary(): "binary", pa.string(): "string"}


def _ddl(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {_SQL[kind]}" for name, kind in columns.items())


def _batch(rows: list, columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[] for _ in columns]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(values, columns.values())], names=list(columns))


def _digest_turns(batches):
    """Each turn with the digests of its conversation up to it and before it, as far as they lie in this partition."""
    part, held = TaskContext.get().partitionId(), None
    for batch in slices(batches):
        rows = []
        for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            goes_on = held is not None and held[0] == conv_id
            if held is not None:
                rows.append((*held, not goes_on))
            if not goes_on:
                depth, sums, powers = 0, [0, 0], [1, 1]
            depth, before, text = depth + 1, tuple(sums), text.encode()
            said = hashlib.blake2b(b"%d:%s%s" % (len(role), role.encode(), text), digest_size=16).digest()
            for i, base in enumerate(BASES.values()):
                powers[i] = powers[i] * base % PRIME
                sums[i] = (sums[i] + int.from_bytes(said[8 * i:8 * i + 8], "little") * powers[i]) % PRIME
            held = (conv_id, part, depth, *sums, *before, len(text))
        yield _batch(rows, _TURNS)
    yield _batch([(*held, True)] if held else [], _TURNS)


def _join_parts(turns: DataFrame) -> DataFrame:
    """``turns`` with whole digests and depths also where a conversation lies in several partitions."""
    ends = turns.where("last").groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "depth", "a", "b"))).alias("ends"))
    # Between two partitions, at most one conversation goes on.
    later = []
    for conv_id, parts in ends.where("size(ends) > 1").collect():
        depth, sums = 0, {"a": 0, "b": 0}
        for i, end in enumerate(parts):
            powers = {name: pow(base, depth, PRIME) for name, base in BASES.items()}
            later.append((conv_id, end["part"], depth, *sums.values(), *powers.values(), i < len(parts) - 1))
            sums = {name: (sums[name] + powers[name] * end[name]) % PRIME for name in sums}
            depth += end["depth"]
    bases = turns.sparkSession.createDataFrame(
        later, "conv_id bigint, part int, turns bigint, sum_a bigint, sum_b bigint, power_a bigint, power_b bigint, goes_on boolean")

    def whole(name: str, lane: str):
        wide = [F.col(c).cast("decimal(18,0)") for c in (name, f"power_{lane}", f"sum_{lane}")]
        return F.when(F.col("turns").isNull(), F.col(name)).otherwise(((wide[0] * wide[1] + wide[2]) % PRIME).cast("bigint")).alias(name)

    return turns.join(F.broadcast(bases), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("depth") + F.coalesce("turns", F.lit(0))).alias("depth"), whole("a", "a"), whole("b", "b"),
        whole("above_a", "a"), whole("above_b", "b"), "size", (F.col("last") & ~F.coalesce("goes_on", F.lit(False))).alias("last"))


def shared_counters(digests: DataFrame, counters: int) -> np.ndarray:
    """The count-min sketch of ``a, b``: for both, which of the ``counters`` (a power of two) went beyond one."""
    def count(batches):
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= COUNTED_TOGETHER:
                yield from count_all(held)
                held = []
        yield from count_all(held)

    def count_all(batches):
        for line in range(2 if batches else 0):
            digests = np.concatenate([batch.column(line).to_numpy() for batch in batches])
            places, counts = np.unique(digests % counters, return_counts=True)
            chunks, low = places >> CHUNK_BITS, (places & ((1 << CHUNK_BITS) - 1)).astype("<u2")
            starts = np.flatnonzero(np.diff(chunks, prepend=-1))
            yield _batch([(line, int(chunks[s]), low[s:e].tobytes(), low[s:e][counts[s:e] > 1].tobytes())
                          for s, e in zip(starts, [*starts[1:], len(chunks)])], _BITS)

    def merge(batches):
        held, once, more = None, None, None
        for batch in batches:
            done = []
            for line, chunk, *found in zip(*(column.to_pylist() for column in batch.columns)):
                if held != (line, chunk):
                    done += [(*held, None, np.packbits(more).tobytes())] if held else []
                    held, once, more = (line, chunk), np.zeros(1 << CHUNK_BITS, bool), np.zeros(1 << CHUNK_BITS, bool)
                new, repeated = (np.frombuffer(places, "<u2") for places in found)
                more[new] |= once[new]
                more[repeated] = once[new] = True
            yield _batch(done, _BITS)
        yield _batch([(*held, None, np.packbits(more).tobytes())] if held else [], _BITS)

    counted = digests.select("a", "b").mapInArrow(count, _ddl(_BITS))
    merged = counted.repartition("line", "chunk").sortWithinPartitions("line", "chunk").mapInArrow(merge, _ddl(_BITS))
    size = 1 << CHUNK_BITS - 3
    bits = np.zeros((2, max(counters >> 3, size)), np.uint8)
    for line, chunk, _, more in merged.toLocalIterator():
        bits[line, chunk * size:(chunk + 1) * size] = np.frombuffer(more, np.uint8)
    return bits


def _mark_alone(prefixes: DataFrame) -> DataFrame:
    """Adds ``alone``, if the sketch proves that no other conversation begins so, and ``above_alone`` for one turn less."""
    counters = min(MAX_COUNTERS, 1 << max(CHUNK_BITS, (SPARE * prefixes.count()).bit_length()))
    sketch = prefixes.sparkSession.sparkContext.broadcast(shared_counters(prefixes, counters))

    def mark(batches):
        for batch in batches:
            alone = []
            for names in (("a", "b"), ("above_a", "above_b")):
                places = [batch.column(name).to_numpy() % counters for name in names]
                shared = [sketch.value[line, p >> 3] >> (7 - (p & 7)).astype(np.uint8) & 1 for line, p in enumerate(places)]
                alone.append(pa.array((shared[0] & shared[1]) == 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, *alone], names=[*batch.schema.names, "alone", "above_alone"])

    marked = prefixes.mapInArrow(mark, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema) + ", alone boolean, above_alone boolean")
    # The root has no turn, so it isn't in the sketch.
    return marked.withColumn("above_alone", F.col("above_alone") & (F.col("depth") > 1))


def _ends(members: DataFrame) -> DataFrame:
    """``a, b, ends``: the digest of the ids, ascending, of the conversations that end at a node. It reads one
    after the other, so that the many copies of one conversation are never held together."""
    columns = {"a": pa.int64(), "b": pa.int64(), "ends": pa.string()}

    def run(batches):
        held, digest = None, None
        for batch in batches:
            done = []
            for *node, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                text = b"" if conv_id == NO_ID else b"%d" % conv_id
                if node != held:
                    done += [(*held, digest.hexdigest())] if held else []
                    held, digest = node, hashlib.sha256(text)
                else:
                    digest.update(b"," + text)
            yield _batch(done, columns)
        yield _batch([(*held, digest.hexdigest())] if held else [], columns)

    return members.select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(run, _ddl(columns))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    Turns are rows of ``conv_id, turn, role, text``, ordered by turn (null first), then role and text. Null roles
    and texts count as empty, and repeated rows are turns of their own. Rows with a null id make up one
    conversation, whose id sorts first. ``ids`` may name conversations that have no turns. Without any
    conversation, the result is empty. Other columns are ignored.

    A node is named by ``conv_id``, its smallest conversation, and ``depth``, its number of turns. Further:
    ``parent_conv_id`` (null for the root), ``n_convs`` that begin so, ``n_children``, ``n_leaves`` (childless
    nodes below it or itself), ``saved_bytes`` (what storing each turn below it or its own once would save, in
    UTF-8), and ``ends_sha256``, of the ids of conversations that end here, ascending and joined by commas.
    """
    turns = stored(ordered_turns(conversations).select("conv_id", "role", "text").mapInArrow(_digest_turns, _ddl(_TURNS)), "turn-digests")
    prefixes = stored(_mark_alone(_join_parts(turns)), "prefixes")

    with_turns = prefixes.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    roots = with_turns
    if ids is not None:
        named = ids.select(F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NO_ID)).alias("conv_id")).distinct()
        roots = with_turns.unionByName(named.join(with_turns, "conv_id", "left_anti").withColumn("last", F.lit(True)))
    root = {name: F.lit(0).cast("bigint") for name in ("depth", "a", "b", "size")} | {
        name: F.lit(None).cast("bigint") for name in ("above_a", "above_b")} | {"above_alone": F.lit(False)}
    shared = prefixes.where("not alone").drop("alone").unionByName(roots.withColumns(root))

    nodes = stored(shared.groupBy("a", "b").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *(
        F.max(name).alias(name) for name in ("depth", "size", "above_a", "above_b", "above_alone"))), "shared-nodes")
    alone = prefixes.where("alone")
    children = (nodes.select("above_a", "above_b", "above_alone").unionByName(alone.select("above_a", "above_b", "above_alone"))
                .where("not above_alone").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("n_children")))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = stored(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"])
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("size"))
                   .withColumn("saved_above", F.coalesce(F.sum("saved").over(above), F.lit(0))), "nodes")

    totals = (nodes.select("conv_id", "saved", (F.col("n_children") == 0).cast("int").alias("leaves"))
              .unionByName(alone.where("last").select("conv_id", F.lit(0).alias("saved"), F.lit(1).alias("leaves")))
              .groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")))
    sums = shared.select("a", "b", "conv_id").join(totals, "conv_id").groupBy("a", "b").agg(
        F.sum("saved").alias("total"), F.sum("leaves").alias("n_leaves"))

    joined = nodes.join(sums, ["a", "b"]).join(_ends(shared.where("last")), ["a", "b"], "left").select(
        "conv_id", "depth", "above_a", "above_b", "above_alone", "n_convs", "n_children", "n_leaves",
        (F.col("total") - F.col("saved_above")).alias("saved_bytes"), F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256"))
    own_id = F.when(F.col("conv_id") == NO_ID, "").otherwise(F.col("conv_id").cast("string"))
    single = alone.select(
        "conv_id", "depth", "above_a", "above_b", "above_alone", F.lit(1).alias("n_convs"), (~F.col("last")).cast("int").alias("n_children"),
        F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_bytes"), F.when(F.col("last"), F.sha2(own_id, 256)).otherwise(NOTHING).alias("ends_sha256"))

    # A beginning of one conversation only goes on in that conversation.
    parents = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent"))
    found = joined.unionByName(single)
    local = found.where("above_alone").withColumn("parent", F.col("conv_id"))
    attached = found.where("not above_alone").join(parents, ["above_a", "above_b"], "left")
    return local.unionByName(attached).select(
        original_id("conv_id"), "depth", F.nullif("parent", F.lit(NO_ID)).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_bytes", "ends_sha256")
