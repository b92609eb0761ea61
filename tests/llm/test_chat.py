"""Windows keep within the budget, hold every turn once as new, and read back exactly."""

import hashlib
import os
import random

import pytest

from logloom.llm import chat
from logloom.llm.packing import SegmentTokenizer, tokenizer_file

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part int"


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("byte_bpe_50k.json")


def made_up_text(rng):
    parts = [*chat.CONTROL, "\\", "<", "[", "|", "s>", "SYS>>", "hello", " ", "\n", "é", "/"]
    return "".join(rng.choices(parts, k=rng.randrange(12)))


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(0)
    for _ in range(20_000):
        text = made_up_text(rng)
        assert chat.unescape(chat.escape(text)) == text
        assert not any(control in chat.escape(text) for control in chat.CONTROL)
        role = made_up_text(rng)
        assert chat.parse(chat.render(role, text)[0] * 2) == [(role, text)] * 2


def conversations():
    """Invented turns: ordinary, very long, empty, with control strings, and one conversation of many turns."""
    rng = random.Random(1)
    rows = [(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]"), (5, 0, None, None),
            (6, 3, "assistant", "word " * 900), (6, 4, "assistant", None), (7, 0, "system", "rule " * 500), (7, 1, "user", "x")]
    # A long system turn leaves little room for the others.
    rows += [(8, 0, "system", "rule " * 1400)] + [(8, turn, ("assistant", "user")[turn % 2], f"{turn} " + "word " * 60) for turn in range(1, 60)]
    for conv in (1, 2, 3):
        turns = 300 if conv == 3 else rng.randrange(5, 40)
        for turn in range(turns):
            role = "system" if turn == 0 and conv != 2 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, made_up_text(rng) + "word " * rng.randrange(60)))
    return rows


@pytest.mark.parametrize(("budget", "fresh", "history"), [(300, 150, 80), (2048, 1024, 512), (100, 60, 0)])
def test_windows(spark, tokenizer, budget, fresh, history):
    rows = conversations()
    docs = spark.createDataFrame([(*r, 9) for r in rows], SCHEMA).repartition(5)
    windows = chat.format_windows(docs, tokenizer, budget, fresh, history).cache()
    encoder, expected = SegmentTokenizer(tokenizer), {}
    for conv, _, role, text in sorted(rows, key=lambda r: r[:2]):
        expected.setdefault(conv, []).append((role or "", text or ""))
    found = {}
    for w in sorted(windows.collect(), key=lambda w: (w.conv_id, w.window)):
        turns, before = chat.parse(w.text), found.setdefault(w.conv_id, [])
        system = [t for t in expected[w.conv_id][:1] if t[0] == "system"]
        if before:
            assert turns[:len(system)] == system
            repeated = turns[len(system):w.n_repeated]
            assert repeated == before[len(before) - len(repeated):]
        else:
            assert w.n_repeated == 0
        fresh_turns = turns[w.n_repeated:]
        learned = [chat.unescape(w.text[t.start:t.end]) for t in w.targets]
        assert learned == [text for role, text in fresh_turns if role == "assistant"]
        if len(fresh_turns) > 1:
            assert sum(len(encoder.encode(chat.render(*t)[0])) // 4 for t in turns) <= budget
        before += fresh_turns
    assert found == expected
    digests = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv, turns in expected.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        r = digests[conv]
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()


def test_repeated_rows_null_ids_and_empty_tables(spark, tokenizer):
    rows = [(None, None, "user", "a", 1), (None, None, "user", "a", 1), (4, None, "assistant", "b", 1)]
    windows = chat.format_windows(spark.createDataFrame(rows, SCHEMA), tokenizer)
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in chat.conversation_digests(windows).collect()} == {(None, 2, 0), (4, 1, 1)}
    empty = chat.format_windows(spark.createDataFrame([], SCHEMA), tokenizer)
    assert chat.conversation_digests(empty).count() == 0
