"""Runs against a search of every period at every place."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from rankwise.llm.periodic_runs import collapse_runs, find_runs, run_summary
from tests.llm.support import documents, prose


def plain_runs(words):
    """Every maximal stretch of every period, shortest periods first."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((i, j - i, q) for (i, j), q in found.items())


def repetitive(rng):
    """Words in which pieces are repeated, within repeats of longer pieces."""
    words = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
    for _ in range(rng.randrange(1, 5)):
        piece = words[rng.randrange(len(words)):][:rng.choice([1, 3, 8, 17, 60])]
        words += piece * rng.choice([1, 2, 3, 5, 30]) + [rng.choice("abcd") for _ in range(rng.randrange(6))]
        words = words[-600:]
    return words


def found_runs(words):
    begin, end, period = find_runs(np.array([ord(w) for w in words], dtype=np.int64))
    return list(zip(begin.tolist(), (end - begin).tolist(), period.tolist()))


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(3)
    for _ in range(1500):
        words = repetitive(rng)
        assert found_runs(words) == plain_runs(words), "".join(words)


def test_sequences_without_runs_and_sequences_full_of_them():
    fibonacci, thue = ["a", "ab"], "a"
    while len(fibonacci[-1]) < 3000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for _ in range(11):
        thue += thue.translate(str.maketrans("ab", "ba"))
    for words in (fibonacci[-1], thue, "a" * 3000, "a" * 23, "ab" * 12, "", "a", ("a" * 9 + "b") * 200):
        assert found_runs(words) == plain_runs(words)


def odd_texts(rng):
    texts = [None, "", " \n", "x", "x " * 24, "x\t" * 23, "é ñ\x0b" * 40, "中文 " * 5000, " ".join(prose(rng, 2000))]
    texts += [" ".join(repetitive(rng)) for _ in range(60)]
    return texts + texts[-20:]


def test_documents_keep_one_period_of_each_run(spark):
    texts = odd_texts(random.Random(4))
    docs = documents(spark, texts).selectExpr("*", "'old' as runs")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    summary = {r.doc_id: r for r in run_summary(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        again = {at for start, length, q in runs for at in range(start + q, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in again)
        assert got[i].source == "a" and len(got[i]) == len(docs.columns) + 1
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        expected = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        assert (summary[i].n_runs, *summary[i][2:6]) == (len(runs), *expected)
        assert summary[i].runs_sha256 == sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert summary[i].collapsed_sha256 == sha256(got[i].collapsed.encode()).hexdigest()


def test_a_very_long_text(spark):
    got = collapse_runs(documents(spark, ["x y " * 300_000 + "z"])).first()
    assert [tuple(r) for r in got.runs] == [(0, 600_000, 2)] and got.collapsed == "x y z"


def test_no_documents(spark):
    assert run_summary(documents(spark, [])).count() == 0
