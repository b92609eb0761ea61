"""Formatting conversations as training windows within a token budget.

Running sums of the turns' tokens cut each conversation into windows at turn boundaries. A window holds
the turns that start within one stretch of the sum; a turn that reaches into the next stretch gets a
window of its own. In front, each window repeats the conversation's system turn and, as far as the budget
allows, the turns before it. Only assistant turns that a window doesn't repeat are training targets, so
each is learned once. As the sums alone decide, a conversation of any length is cut in parallel.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import slices, stored
from logloom.llm.packing import SegmentTokenizer

BUDGET = 2048
#: Tokens of the sum to a window, and the most that repeated turns may take of the rest.
FRESH = 1024
HISTORY = 512

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates give a meaning. Inside a text, they get a backslash after the first character.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_REST = rf"(?=\\*(?:{'|'.join(re.escape(c[1:]) for c in CONTROL)}))"
_PLAIN, _ESCAPED = re.compile(rf"([<\[]){_REST}"), re.compile(rf"([<\[])\\{_REST}")
_TURNS = ("conv_id bigint, part int, place bigint, at bigint, size bigint, system_size bigint, role string, "
          "turn string, text_start int, text_end int")


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and ends."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def parse(window: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a window."""
    turns = []
    for turn in window.split(END)[:-1]:
        role, _, text = turn.removeprefix(START).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def _placed_turns(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Each turn in the template with its place in the conversation, the tokens before it and those of the system turn."""
    def run(batches):
        encoder, part = SegmentTokenizer(tokenizer), TaskContext.get().partitionId()
        current = object()
        for batch in slices(batches):
            found = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != current:
                    current, place, at, system = conv_id, 0, 0, 0
                turn, start, end = render(role or "", text or "")
                size = len(encoder.encode(turn)) // 4
                if place == 0 and role == "system":
                    system = size
                found.append((conv_id, part, place, at, size, system, role or "", turn, start, end))
                place, at = place + 1, at + size
            kinds = (pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.string(), pa.string(), pa.int32(), pa.int32())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                                 names=re.findall(r"(\w+) \w+", _TURNS))

    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartitionByRange(n, "conv_id", "turn", "role", F.xxhash64("text"))
               .sortWithinPartitions("conv_id", "turn", "role", F.xxhash64("text")).select("conv_id", "role", "text"))
    turns = stored(ordered.mapInArrow(run, _TURNS), "turns")
    # A conversation may go on in the next partitions; at most one does so at the end of each.
    totals = turns.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.sum("size").alias("tokens"),
                                                  F.min_by("system_size", "place").alias("system"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("conv_id", "part", F.sum("n").over(before).alias("n"), F.sum("tokens").over(before).alias("tokens"),
                          F.first("system").over(before).alias("system")).where("n is not null")
    return turns.join(F.broadcast(bases), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("n", F.lit(0))).alias("place"),
        (F.col("at") + F.coalesce("tokens", F.lit(0))).alias("at"), "size", F.coalesce("system", "system_size").alias("system_size"),
        "role", "turn", "text_start", "text_end")


def format_windows(conversations: DataFrame, tokenizer: str, budget: int = BUDGET, fresh: int = FRESH,
                   history: int = HISTORY) -> DataFrame:
    """Training windows: ``conv_id, window`` (ascending), ``text, n_repeated`` (its first turns that
    repeat earlier ones) and ``targets``, the spans of the text to learn.

    Turns are rows of ``conv_id, turn, role, text``, ordered by turn, then role. Null texts and roles count
    as empty, and repeated rows are turns of their own. Rows with a null id make up one conversation. A window
    only exceeds the budget if a single turn, with the system turn, does. An empty table gives an empty
    result. Other columns are ignored.
    """
    rows = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                                F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    placed = _placed_turns(rows.fillna({"conv_id": -(1 << 63)}), tokenizer)
    # The system turn is in every window, so the longer it is, the shorter are the stretches.
    length = F.greatest(F.lit(1), F.least(F.lit(fresh), budget - F.col("system_size"))).alias("length")
    stretch = F.expr("at div length")
    reaches = F.expr("(at + size - 1) div length") > stretch
    turns = stored(placed.select("*", length).select("*", stretch.alias("stretch"), (2 * stretch + reaches.cast("int")).alias("window")), "placed-turns")
    parts = F.struct("place", F.lit(False).alias("repeated"), "role", "turn", "text_start", "text_end").alias("part")

    system = turns.where("place = 0 and role = 'system'").select(
        "conv_id", F.struct("place", F.lit(True).alias("repeated"), "role", "turn", "text_start", "text_end").alias("system"))
    windows = stored(turns.groupBy("conv_id", "window").agg(F.min("at").alias("first"), F.sum("size").alias("used"), *(
        F.first(name).alias(name) for name in ("length", "system_size"))), "windows")
    later = windows.where("first > 0").join(system, "conv_id", "left")
    room = F.least(F.lit(history), budget - F.col("used") - F.col("system_size"))
    asking = later.withColumn("room", room).where("room > 0").select("conv_id", "window", "first", "room", F.explode(F.expr(
        "sequence(greatest(0, first - room) div length, first div length)")).alias("stretch"))
    earlier = (turns.drop("window").join(asking, ["conv_id", "stretch"])
               .where("at >= first - room and at < first and not (place = 0 and role = 'system')")
               .select("conv_id", "window", parts.withField("repeated", F.lit(True)).alias("part")))

    whole = (turns.select("conv_id", "window", parts).unionByName(earlier)
             .unionByName(later.where("system is not null").select("conv_id", "window", F.col("system").alias("part")))
             .groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("part")).alias("parts")))
    starts = F.expr("transform(parts, (p, i) -> aggregate(slice(parts, 1, i), 0, (n, q) -> n + length(q.turn)))")
    return whole.withColumn("starts", starts).select(
        F.nullif("conv_id", F.lit(-(1 << 63))).alias("conv_id"), "window",
        F.expr("array_join(transform(parts, p -> p.turn), '')").alias("text"),
        F.expr("size(filter(parts, p -> p.repeated))").alias("n_repeated"),
        F.expr("""transform(filter(arrays_zip(parts, starts), x -> x.parts.role = 'assistant' and not x.parts.repeated),
            x -> struct(x.starts + x.parts.text_start as start, x.starts + x.parts.text_end as end))""").alias("targets"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read back from their texts: ``conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    def run(batches):
        current = None
        for batch in slices(batches, 200):
            done = []
            for conv_id, text, n_repeated, targets in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current[0] != conv_id:
                    done += [current] if current else []
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text)[n_repeated:]:
                    current[1] += 1
                    current[2].update(f"{role}\n{said}\n".encode())
                for target in targets:
                    learned = unescape(text[target["start"]:target["end"]])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(text)
            yield from _digest_rows(done)
        yield from _digest_rows([current] if current else [])

    near = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return near.select("conv_id", "text", "n_repeated", "targets").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def _digest_rows(done: list[list]):
    if done:
        columns = zip(*((c, n, t.hexdigest(), chars, loss.hexdigest(), size) for c, n, t, chars, loss, size in done))
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[
            "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
