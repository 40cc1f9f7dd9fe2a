"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns what
it keeps, in the same columns; the last one returns the pieces of the training
sequences. Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import decontaminate, near_duplicates, packing, quality, repeats
from fleetlake.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, as learnt from the labelled ones.

    All documents stay if the labelled ones don't show both kinds: nothing then tells good from bad.
    """
    network = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if len(network.learnt) < 2:
        return docs
    return quality.score(docs, network).filter("score >= 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of 20 words or more that an earlier document has; documents with nothing left go."""
    cleaned = repeats.remove_repeats(docs)
    return _with_text(cleaned.filter("n_removed = 0 or n_removed < n_words"), docs.columns, F.col("kept"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that benchmark items have too; documents made up of them for the most part go."""
    cleaned = decontaminate.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _with_text(cleaned, docs.columns, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens that each mix the sources alike."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _with_text(df: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """``columns`` with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return df.select(*[new.get(c, F.col(c)).alias(c) for c in columns])


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate join", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder that also holds ``labels`` and ``benchmark``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
