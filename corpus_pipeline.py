"""Turns raw documents into token pieces for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame. Every stage is written before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.llm import decontaminate, near_duplicates, pieces, quality, toxicity
from souk.llm.staging import read_corpus, stage

# Documents that share this percentage of their shingles are copies of one text.
NEAR_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.keep_good(docs)


def toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents; the scorer learns from the labelled ones among them."""
    return toxicity.drop_toxic(docs, read_corpus(spark, sf_dir, "labels"))


def duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_each(docs, NEAR_PERCENT)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items; a few common words are no passage."""
    return decontaminate.drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"), shortest=decontaminate.WINDOW)


def token_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as pieces and decode them again."""
    return pieces.encode_and_decode(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_documents),
    ("near duplicates", duplicates),
    ("benchmark decontamination", benchmark_text),
    ("token pieces", token_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), "corpus")
    return docs
