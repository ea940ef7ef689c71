"""Turn raw documents into tokens for training, stage by stage.

1. ``language``: documents without a recognizable language go; if none has a label to learn from, only those without letters.
2. ``near_duplicates``: one document of each group of near-duplicates stays.
3. ``repeated_passages``: passages that many documents share are cut out.
4. ``mixing``: small sources are repeated more often than large ones.
5. ``tokens``: texts become byte-level BPE token ids.

Each stage reads what its predecessor wrote.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rankwise.llm.byte_bpe import encode_documents
from rankwise.llm.language import UNDETERMINED, fit_languages, predict_languages
from rankwise.llm.mixing import balanced_weights, mix_sources
from rankwise.llm.near_duplicates import drop_near_duplicates
from rankwise.llm.repeats import remove_repeated_passages
from rankwise.llm.vocabulary import BYTE_RANKS, read_byte_ranks, tokenizer_file
from rankwise.session import workspace
from rankwise.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text has letters and is more likely in one language than in all others together.

    Without any labelled document there are no languages to compare, and letters are enough.
    """
    model = fit_languages(docs, tokenizer_file(BYTE_RANKS))
    if not model.languages:
        return docs.where(docs.text.rlike(r"\p{L}"))
    judged = predict_languages(docs, model)
    return judged.where((judged.lang_pred != UNDETERMINED) & (judged.score >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares most sequences of five words."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out runs of 35 words that stand in more than one place; ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs)
    return cut.selectExpr(*["char_length(text) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns]).to(docs.schema)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources gain, and shuffle them."""
    return mix_sources(docs, balanced_weights(docs))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, token_ids`` of every document."""
    ranks = read_byte_ranks(tokenizer_file(BYTE_RANKS))
    return encode_documents(docs.select("doc_id", "source", "text"), ranks).select("doc_id", "source", "token_ids")


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{workspace(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
