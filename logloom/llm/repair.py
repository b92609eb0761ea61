"""Repairing conversations whose turns don't alternate, with the fewest edits.

A good conversation is empty, or has an optional system turn and then pairs of a user and an assistant turn. So
after any turn, all that matters is one of four states: nothing yet, or the last turn was the system's, a user's
or an assistant's. The cheapest edits are found by divide and conquer: the costs of reaching each state from the
start and of finishing from each state meet in the middle, the best crossing is chosen, and both halves are solved
in the same way. This takes linear space, as no table of all turns and states is kept.

Conversations are cut into segments, which separate tasks reduce to the costs between any two states. The same
search over these costs gives the states at the cuts, and then each segment is solved on its own. So no task ever
holds a whole conversation, however long.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import SPACES, slices, stored
from logloom.llm.turns import NO_ID, ordered_turns, original_id

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: What it costs to leave a turn in that breaks off in the middle of a sentence.
TRUNCATED = 5

#: Turns in a segment, as a power of two.
SEGMENT_BITS = 12
#: Up to this length, segments are remembered: most conversations are short and alike.
REMEMBERED = 24

ROLES, FAULTS = "suax", ("none", "truncated", "blank", "duplicate")
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after the user or assistant turn that a state calls for.
NEXT = (USER, USER, ASSISTANT, USER)
#: Where a kept turn leads from each state that allows it, by the initial of its role.
ALLOWED = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
NEVER = 1 << 60


class Step:
    """What one turn or segment costs between states: for each target, (source, cost, rank of its edits)."""

    def __init__(self, ways: dict[tuple[int, int], tuple[int, object]]):
        self.edits = {pair: edits for pair, (_, edits) in ways.items()}
        self.into = [[(p, cost, sorted(e for (a, _), (_, e) in ways.items() if a == p).index(edits))
                      for (p, q), (cost, edits) in ways.items() if q == target] for target in STATES]


def _turn_step(role: str, fault: str) -> Step:
    """The cheapest edits of a turn, insertions before it included; of equally cheap ones, the least text."""
    ways: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        state, cost, inserted = start, 0, ""
        for _ in STATES:
            options = [(state, DELETE, "D")]
            if fault in ("none", "truncated"):
                extra = TRUNCATED if fault == "truncated" else 0
                options.append((NEXT[state], REROLE + extra, "R"))
                if state in ALLOWED[role]:
                    options.append((ALLOWED[role][state], KEEP + extra, "K"))
            for end, price, edit in options:
                ways[start, end] = min(ways.get((start, end), (NEVER, "")), (cost + price, inserted + edit))
            state, cost, inserted = NEXT[state], cost + INSERT, inserted + "I"
    return Step(ways)


TURNS = {chr(65 + 4 * f + r): _turn_step(role, fault) for f, fault in enumerate(FAULTS) for r, role in enumerate(ROLES)}
#: After the last turn, a conversation may need more turns to end with an assistant's.
CLOSING = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
END = Step({(state, ASSISTANT): (INSERT * len(edits), edits) for state, edits in CLOSING.items()})


def forward(steps: list[Step], start: int) -> tuple[list[int], list[int]]:
    """The least cost of reaching each state, and how the least edits that do so rank among each other.

    Edits of the same turns never begin with one another, so their order is known before what follows them.
    """
    costs, ranks = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for step in steps:
        best = [min([(costs[p] + cost, ranks[p], rank) for p, cost, rank in ways if costs[p] < NEVER], default=(NEVER, 4, 0))
                for ways in step.into]
        order = sorted(b[1:] for b in best)
        costs, ranks = [b[0] for b in best], [order.index(b[1:]) for b in best]
    return costs, ranks


def backward(steps: list[Step], end: int) -> list[int]:
    """The least cost of reaching ``end`` from each state."""
    costs = [NEVER] * 4
    costs[end] = 0
    for step in reversed(steps):
        before = [NEVER] * 4
        for q, ways in enumerate(step.into):
            for p, cost, _ in ways:
                before[p] = min(before[p], cost + costs[q])
        costs = before
    return costs


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way, with the least edits of equally cheap ones."""
    if len(steps) <= 1:
        return [end] * len(steps)
    left, right = steps[:len(steps) // 2], steps[len(steps) // 2:]
    (costs, ranks), rest = forward(left, start), backward(right, end)
    meet = min(STATES, key=lambda state: (costs[state] + rest[state], ranks[state]))
    return crossings(left, start, meet) + crossings(right, meet, end)


def _segment_costs(codes: str) -> list[int]:
    """For each first state, the costs of ending in each state and the ranks of the edits."""
    return [n for start in STATES for numbers in forward([TURNS[c] for c in codes], start) for n in numbers]


def _segment_edits(codes: str, start: int, end: int) -> tuple[str, list[str]]:
    """The edits of a segment, and for each turn what it becomes: ``U`` and ``A`` are new turns, ``K`` the turn
    itself, ``u`` and ``a`` the turn in another role."""
    audit, made, state = [], [], start
    for code, after in zip(codes, crossings([TURNS[c] for c in codes], start, end)):
        edits = TURNS[code].edits[state, after]
        audit.append(edits)
        turns = ""
        for edit in edits:
            if edit in "IR":
                state = NEXT[state]
                turns += ("UA" if edit == "I" else "ua")[state - USER]
            elif edit == "K":
                turns += edit
        made.append(turns)
        state = after
    return "".join(audit), made


_short_costs, _short_edits = lru_cache(1 << 16)(_segment_costs), lru_cache(1 << 16)(_segment_edits)


def _illegal(roles: str) -> int:
    """Neighbours that can't follow each other."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def _measure(batches):
    """Costs between states for each segment."""
    for batch in slices(batches):
        codes = batch.column(2).to_pylist()
        costs = [(_short_costs if len(c) <= REMEMBERED else _segment_costs)(c) for c in codes]
        roles = ["".join(ROLES[(ord(turn) - 65) % 4] for turn in c) for c in codes]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(costs, pa.list_(pa.int64())), pa.array([r[0] + r[-1] for r in roles]),
             pa.array([_illegal(r) for r in roles], pa.int64())], names=["conv_id", "segment", "costs", "ends", "illegal"])


def _connect(batches):
    """The states between the segments of each conversation."""
    for batch in slices(batches):
        rows = []
        for conv_id, segments in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            steps = [Step({(p, q): (s["costs"][8 * p + q], s["costs"][8 * p + 4 + q]) for p in STATES for q in STATES
                           if s["costs"][8 * p + q] < NEVER}) for s in segments]
            state, before = START, ""
            for i, (s, after) in enumerate(zip(segments, crossings([*steps, END], START, ASSISTANT))):
                closing = CLOSING[after] if i == len(segments) - 1 else ""
                rows.append((conv_id, s["segment"], state, after, closing, s["costs"][8 * state + after] + INSERT * len(closing),
                             s["illegal"] + _illegal(before + s["ends"][0])))
                state, before = after, s["ends"][1]
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["conv_id", "segment", "start", "end", "closing", "cost", "illegal"])


def _edit(batches):
    """The edits of each segment between its two states."""
    for batch in slices(batches):
        audits, made = [], []
        for codes, start, end, closing in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
            audit, turns = (_short_edits if len(codes) <= REMEMBERED else _segment_edits)(codes, start, end)
            audits.append(audit + closing)
            made.append([*turns[:-1], turns[-1] + ("UA"[-len(closing):] if closing else "")])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(audits, pa.string()),
                                          pa.array(made, pa.list_(pa.string()))], names=["conv_id", "segment", "audit", "made"])


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and what was wrong with each conversation.

    Turns are rows of ``conv_id, turn, role, text``, ordered by turn (null first), then role and text. A turn's
    first fault counts: ``blank`` (only white space, or null), ``duplicate`` (role and text seen earlier in the
    conversation) or ``truncated`` (doesn't end with ``.``, ``!`` or ``?``). Edits are to keep a turn, to give it
    the role user or assistant, to delete it, which blank turns and duplicates require, and to insert an empty
    user or assistant turn. Only the first letter of a role counts; roles other than system, user and assistant
    can't be kept.

    Repaired turns are ``conv_id, place, role, text``; ``place`` gives their order. The report has ``conv_id``,
    ``gaps`` (missing turn numbers), the numbers of ``blank``, ``duplicate``, ``truncated`` turns and of
    ``illegal`` neighbours, and the edits' ``cost`` and ``audit`` (their initials in order). Rows with a null id
    make up one conversation. An empty table gives empty results. Other columns are ignored.
    """
    words = F.rtrim("text", F.lit(SPACES.decode()))
    fault = (F.when(words == "", 2).when(F.right(words, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1))
    role = F.coalesce(F.nullif(F.instr(F.lit(ROLES[:3]), F.left("role", F.lit(1))) * (F.col("role") != "").cast("int"), F.lit(0)) - 1, F.lit(3))
    turns = stored(ordered_turns(conversations).select(
        "*", fault.alias("fault"), role.alias("initial"), F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias("said")), "turns")

    first = turns.where("fault != 2").groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = turns.select("conv_id", "turn", "place", "fault", "initial", "said").join(first.drop("n"), ["conv_id", "said"], "left")
    marked = stored(marked.withColumn("fault", F.when(F.col("place") > F.col("first"), 3).otherwise(F.col("fault"))).drop("said", "first"), "faults")

    code = F.char(65 + 4 * F.col("fault") + F.col("initial"))
    ordered = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    segments = stored(marked.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(
        ordered.alias("turns")).select("conv_id", "segment", F.array_join("turns.code", "").alias("codes"),
                                       F.col("turns")[0]["place"].alias("first")), "segments")
    costs = segments.select("conv_id", "segment", "codes").mapInArrow(
        _measure, "conv_id bigint, segment bigint, costs array<bigint>, ends string, illegal bigint")
    states = stored(costs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "costs", "ends", "illegal"))))
                    .mapInArrow(_connect, "conv_id bigint, segment bigint, start int, end int, closing string, cost bigint, illegal bigint"), "states")
    edits = stored(segments.join(states, ["conv_id", "segment"]).select("conv_id", "segment", "codes", "start", "end", "closing")
                   .mapInArrow(_edit, "conv_id bigint, segment bigint, audit string, made array<string>"), "edits")

    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == FAULTS.index(name)).alias(name) for name in ("blank", "duplicate", "truncated")))
    audits = edits.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "audit"))).alias("parts")).select(
        "conv_id", F.array_join("parts.audit", "").alias("audit"))
    report = (faults.join(states.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost")), "conv_id")
              .join(audits, "conv_id").select(original_id("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    changed = (edits.join(segments.select("conv_id", "segment", "first"), ["conv_id", "segment"])
               .select("first", F.posexplode("made").alias("n", "made")).where("made != 'K'")
               .select((F.col("first") + F.col("n")).alias("place"), "made"))
    made = turns.join(changed, "place", "left").select(
        "conv_id", "place", "role", "text", F.posexplode(F.split(F.coalesce("made", F.lit("K")), "(?!^)")).alias("n", "made")).where("made != ''")
    role = F.when(F.lower("made") == "u", "user").when(F.lower("made") == "a", "assistant").otherwise(F.col("role"))
    repaired = made.select(original_id("conv_id"), (F.col("place") * 8 + F.col("n")).alias("place"), role.alias("role"),
                           F.when(F.col("made").isin("U", "A"), "").otherwise(F.col("text")).alias("text"))
    return repaired, report


def text_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256``: the digest of each conversation's turns, a line ``role:text`` for each. Turns are
    read one after the other, so that only one is held at a time."""
    def run(batches):
        current = None
        for batch in slices(batches, 200):
            done = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current[0] != conv_id:
                    done += [current] if current else []
                    current = (conv_id, hashlib.sha256(f"{role}:{text}".encode()))
                else:
                    current[1].update(f"\n{role}:{text}".encode())
            yield _digests(done)
        yield _digests([current] if current else [])

    near = turns.withColumn("conv_id", F.coalesce("conv_id", F.lit(NO_ID))).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    found = near.select("conv_id", "role", "text").mapInArrow(run, "conv_id bigint, sha256 string")
    return found.select(original_id("conv_id"), "sha256")


def _digests(done: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d.hexdigest() for _, d in done], pa.string())],
                                      names=["conv_id", "sha256"])
