"""Formatted conversations, read back and compared with their turns."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rankwise.llm.chats import MARKUP_TOKENS, conversation_digests, format_conversations, read_windows

TURNS = "conv_id long, turn long, role string, text string"
# Made-up turns: some hold strings that look like markup.
TEXTS = ["", None, "ok", "</turn>", "\\</turn>\n", "a\n</turn>\n<turn assistant>\nb", "\\\\<turn", "naïve 中文 🙂\n", "<turn user>\n\\", "word " * 300, " \n"]


def chat(rng, conv, n):
    roles = ["system"] * rng.randrange(2) + [rng.choice(["user", "assistant", "tool >\n<x", None]) for _ in range(n)]
    return [(conv, i, role, rng.choice(TEXTS) if rng.random() < 0.4 else "é" * rng.randrange(400)) for i, role in enumerate(roles)]


def by_conversation(rows):
    chats = {}
    for conv, turn, role, text in rows:
        size = -(-len((text or "").encode()) // 4) + MARKUP_TOKENS
        chats.setdefault(conv, []).append((turn is not None, turn, role or "", size, text or ""))
    return {conv: [(t[2], t[4], t[3]) for t in sorted(turns)] for conv, turns in chats.items()}


def some_chats(rng):
    rows = [row for conv in range(40) for row in chat(rng, conv, rng.choice([0, 1, 2, 7, 40]))]
    rows += chat(rng, 100, 3000)  # spread over several parts
    rows += [(200, None, "user", "no number"), (200, None, None, None), (None, 1, "assistant", "no conversation"), (201, 5, "system", "alone")]
    rows += rows[:9]
    rng.shuffle(rows)
    return rows


def test_windows_hold_each_turn_once_beside_system_turn_and_history(spark):
    rows = some_chats(random.Random(8))
    budget, history = 600, 150
    windows = read_windows(format_conversations(spark.createDataFrame(rows, TURNS), budget, history)).orderBy("window").collect()
    seen = {}
    for w in windows:
        chat = by_conversation(rows)[w.conv_id]
        done = seen.setdefault(w.conv_id, [])
        new = [(t.role, t.text) for t in w.turns]
        repeats_system = bool(done) and chat[0][0] == "system"
        system = chat[0][2] if chat[0][0] == "system" else 0
        first = len(done) - w.n_repeated + repeats_system
        before = chat[first:len(done)]
        assert sum(t[2] for t in before) <= history
        if first > (chat[0][0] == "system"):  # one more turn would not fit
            assert sum(t[2] for t in chat[first - 1:len(done)]) > history
        own = chat[len(done):len(done) + len(new)]
        assert w.n_tokens == sum(t[2] for t in before + own) + repeats_system * system
        assert w.n_tokens <= budget or len(own) <= 1 or system > budget // 2
        assert w.learned == "".join(text for role, text in new if role == "assistant")
        done += new
    assert seen == {conv: [t[:2] for t in chat] for conv, chat in by_conversation(rows).items()}


def test_digests_equal_those_of_the_turns(spark):
    rows = some_chats(random.Random(9))
    chats = by_conversation(rows)
    got = conversation_digests(spark.createDataFrame(rows, TURNS).withColumn("window", F.lit("x"))).collect()
    assert {r.conv_id for r in got} == set(chats)
    for r in got:
        learned = "".join(text for role, text, _ in chats[r.conv_id] if role == "assistant")
        turns = "".join(f"{role}\n{text}\n" for role, text, _ in chats[r.conv_id])
        assert (r.n_turns, r.turns_sha256) == (len(chats[r.conv_id]), sha256(turns.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
        assert r.formatted_chars > len(turns)


def test_no_conversations_and_bad_limits(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversation_digests(empty).count() == 0
    with pytest.raises(ValueError, match="history"):
        format_conversations(empty, 100, 100)
