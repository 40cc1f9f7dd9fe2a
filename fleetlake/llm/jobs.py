"""Jobs over a folder of tables: each reads the whole tables it needs and returns its operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import chat, decontaminate, license_scan, main_text, near_duplicates, packing, quality, repeats, shards, token_alignment, topk, url_filter

URL_RULES = [
    url_filter.Rule("org", "/", True),
    url_filter.Rule("example.org", "/es/", False),
    url_filter.Rule("example.org", "/en/1", False),
    url_filter.Rule("com", "/fr/", True),
    url_filter.Rule("com", "/de/", False),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents in random order to 16 shards whose row counts differ by one at most."""
    placed = shards.shuffle_into_shards(_table(spark, tables, "documents"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of ten words that a benchmark item has too."""
    judged = decontaminate.contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pack_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens that each mix the sources as the whole corpus does.

    ``tokenizer`` defaults to the byte-level BPE ranks in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(_table(spark, tables, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from training for a fair test."""
    documents = _table(spark, tables, "documents")
    network = quality.train(documents, _table(spark, tables, "labels"), usable=lambda key: ~_held_out(key))
    scored = quality.score(documents.select("doc_id", "text"), network)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def _held_out(key: Column) -> Column:
    return F.crc32(key.cast("string")) % 4 == 2


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best inner products among all embeddings for every embedding whose id is divisible by 100."""
    vectors = _table(spark, tables, "embeddings")
    return topk.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10, scale=1024)


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page's URL by the site rules, and by trees learnt from them where no rule fits."""
    judged = url_filter.judge(_table(spark, tables, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "risk")


def extract_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every page, without what surrounds it."""
    extracted = main_text.extract(_table(spark, tables, "pages"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, directly or through others."""
    found = near_duplicates.near_duplicates(_table(spark, tables, "documents"))
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of each document once every run of 20 words is kept at its first occurrence only."""
    cleaned = repeats.remove_repeats(_table(spark, tables, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def format_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Every turn of the conversations with its recovered role, rendered in one chat format."""
    return chat.format_turns(_table(spark, tables, "conversations"))


def align_tokens(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document, and how usual these links are.

    ``folder`` holds the tokenizers; it defaults to the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned, _ = token_alignment.align(_table(spark, tables, "documents"), *paths, keep=["doc_id"], groups=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def scan_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Which licences every document names or holds.

    ``base_labels`` come from plain mentions, ``labels`` from notices and licence texts too. ``score`` is the share of the
    document's words that belong to such wording: near 1 for a licence file, near 0 for a long text with a notice.
    """
    scanned = license_scan.scan(_table(spark, tables, "documents").select("doc_id", "text"))
    mentions = F.filter("places", lambda p: p["mention"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(F.transform(mentions, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(mentions, lambda p: p["start"])).alias("last_word"),
        labels(mentions).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.try_divide(F.col("n_covered"), F.col("n_words")), F.lit(0.0)).alias("score"),
    )
