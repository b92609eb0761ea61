"""Repairs equal a plain search over all edits, also where a conversation is cut into segments. All turns are made up."""

import hashlib
import random
from functools import lru_cache

import pytest

from logloom.llm import repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"


def expected(rows):
    """The report and repaired turns of one conversation by trying all edits from each turn on."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))

    def follows(said, initial):
        return initial in {"": "su", "s": "u", "u": "a", "a": "u"}[said]

    @lru_cache(None)
    def cheapest(i, said, inserted):
        """Cost, audit and repaired turns from turn i on, after ``inserted`` insertions in front of it."""
        options = []
        if inserted < 3:
            for role in ("user", "assistant"):
                if follows(said, role[0]):
                    cost, audit, turns = cheapest(i, role[0], inserted + 1)
                    options.append((cost + 5, "I" + audit, ((role, ""), *turns)))
        if i == len(rows):
            return min(options + [(0, "", ())] * (said in ("", "a")), default=(99, "", ()))
        _, role, text = rows[i]
        cost, audit, turns = cheapest(i + 1, said, 0)
        options.append((cost + 2, "D" + audit, turns))
        if faults[i] not in ("blank", "duplicate"):
            for name, price, edit in ((role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")):
                if name[:1] and follows(said, name[0]) and (edit == "K" or name != role):
                    cost, audit, turns = cheapest(i + 1, name[0], 0)
                    options.append((cost + price + 5 * (faults[i] == "truncated"), edit + audit, ((name, text), *turns)))
        return min(options, default=(99, "", ()))

    cost, audit, turns = cheapest(0, "", 0)
    numbers = [t for t, *_ in rows if t is not None]
    initials = [role[:1] for _, role, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit), turns


def made_up(rng, turns):
    texts = ["Yes.", "No!", "Why?", "cut off", "", None, " \n", "Fine. ", "x"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [(rng.choice([None, *range(turns)]), rng.choice(roles), rng.choice(texts) if rng.random() < .5 else f"{rng.random()}.") for _ in range(turns)]


@pytest.mark.parametrize("bits", [1, 12])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "SEGMENT_BITS", bits)
    rng = random.Random(bits)
    conversations = {conv: made_up(rng, rng.randrange(1, 9)) for conv in range(300)} | {None: made_up(rng, 6), 999: made_up(rng, 80)}
    rows = [(conv, *row, "clashing") for conv, turns in conversations.items() for row in turns]
    repaired, report = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    turns = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    digests = {r.conv_id: r.sha256 for r in repair.text_digests(repaired).collect()}
    for conv, rows in conversations.items():
        numbers, made = expected(rows)
        assert (found[conv], turns.get(conv, [])) == (numbers, list(made)), rows
        if made:
            assert digests[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()
    assert len(found) == len(conversations)


def test_empty_table(spark):
    repaired, report = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == report.count() == repair.text_digests(repaired).count() == 0
