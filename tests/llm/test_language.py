"""Language identification: exact sums over segmentations, and accuracy on held-out documents."""

from __future__ import annotations

import os
from math import isclose, log

import numpy as np
import pyarrow as pa

from rankwise.llm.language import LanguageModel, Pieces, _Lattice, document_languages, fit_languages, predict_languages
from rankwise.llm.vocabulary import BYTE_RANKS, tokenizer_file
from rankwise.sources.tables import read_table
from tests.llm.support import documents


def total(word: bytes, p: dict[bytes, float]) -> float:
    return 1.0 if not word else sum(q * total(word[len(s):], p) for s, q in p.items() if word.startswith(s))


def small_model() -> tuple[LanguageModel, dict[bytes, float]]:
    p = {b" ": 0.1, b" a": 0.05, b"a": 0.2, b"b": 0.15, b"ab": 0.25, b"aba": 0.1, b"ba": 0.1, b"abababababba": 0.05}
    return LanguageModel(["x"], Pieces(list(p)), np.array([[q] for q in p.values()])), p


def test_word_scores_sum_over_all_segmentations():
    model, p = small_model()
    words = ["a", "ab", "abab", "bbaaba", "abababaab", "b" + "abababababba" * 2 + "ab"]
    for word, score in zip(words, model.word_scores(pa.array(words))[:, 0]):
        assert isclose(score, log(total(b" " + word.encode(), p))), word


def test_very_long_words_neither_vanish_nor_break_at_borders():
    model, _ = small_model()
    one, two, three = model.word_scores(pa.array(["ab" * n for n in (5000, 5001, 5002)]))[:, 0]
    assert one < -5000 and isclose(two - one, three - two, rel_tol=1e-6)


def test_expected_uses_follow_all_segmentations():
    model, p = small_model()
    uses = _Lattice(pa.array(["aba", "b"]), model.pieces).expected(np.log(model.probabilities), np.array([[3.0], [2.0]]))[:, 0]
    step = 1e-6
    for i, piece in enumerate(p):  # the use of a piece is how fast the scores grow with the logarithm of its probability
        more = {**p, piece: p[piece] * (1 + step)}
        growth = sum(n * (log(total(w, more)) - log(total(w, p))) for w, n in ((b" aba", 3), (b" b", 2))) / log(1 + step)
        assert isclose(uses[i], growth, abs_tol=1e-4), piece


def test_held_out_accuracy(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents").select("doc_id", "lang")
    rows = document_languages(spark, os.path.join(data_root, "sf0.01")).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_empty_tables(spark):
    texts = ["the cat and the dog", "le chat et le chien", None, "", "123 !?", "THE DOG", "x" * 5000, "日本", "\u0301 12 \u0308!"]
    docs = documents(spark, texts, ["en", "fr", "en", None, None, None, "en", None, None]).withColumnRenamed("source", "score")
    model = fit_languages(docs, tokenizer_file(BYTE_RANKS))
    rows = predict_languages(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows][:6] == ["en", "fr", "und", "und", "und", "en"]
    assert all(r.lang_pred in ("en", "fr") for r in rows[6:8]) and rows[2].score == 0
    assert rows[8].lang_pred == "und"  # marks without a letter
    untrained = fit_languages(docs.limit(0), tokenizer_file(BYTE_RANKS))
    assert {r.lang_pred for r in predict_languages(docs, untrained).collect()} == {"und"}
    assert predict_languages(docs.limit(0), model).count() == 0


def test_languages_without_spaces(spark):
    # The sentences are made up for the test.
    known = {"ja": ["今日は天気がとても良いです", "私は毎日学校へ行きます", "この本はとても面白いです"],
             "zh": ["今天的天气非常好我们去公园", "我每天都去学校学习中文", "这本书非常有意思我很喜欢"],
             "ru": ["сегодня очень хорошая погода", "каждый день я хожу в школу", "эта книга очень интересная"]}
    rows = [(text, lang) for lang, texts in known.items() for text in texts]
    model = fit_languages(documents(spark, [r[0] for r in rows], [r[1] for r in rows]), tokenizer_file(BYTE_RANKS))
    new = ["天気が良いので学校へ行きます", "我们今天去学校这本书很好", "сегодня я читаю интересную книгу"]
    assert [r.lang_pred for r in predict_languages(documents(spark, new), model).orderBy("doc_id").collect()] == ["ja", "zh", "ru"]
