"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of normalised words. A broadcast hash set
of short word runs from these windows is probed while the documents are
scanned: every window covers a whole run that starts at a multiple of the
run's length, so one probe per run length misses nothing. Only around hits are
full windows built and compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.frames import Carried

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: In lower-cased text: ASCII characters that are neither digits nor letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words in text that keeps its case, alone and with the separators before them.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD_WITH_LEAD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*" + WORD
AFTER_LAST_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*$"
#: Up to so many word runs, the benchmark is sent to every task; beyond it, Spark joins by shuffling.
BROADCAST_RUNS = 4_000_000


def normalised_words(text: Column) -> Column:
    """Runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters; none for null."""
    words = F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _benchmark_windows(benchmark: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """(item, window words, length): all runs of ``width`` words, or the whole item if it has fewer but not none."""
    words = benchmark.select(F.col(item).alias("item"), normalised_words(F.col(text)).alias("words"))
    words = words.filter(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(width)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    return words.select("item", "words", "length", F.explode(starts).alias("start")).select(
        "item", "length", F.slice("words", F.col("start"), F.col("length")).alias("window")
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    width: int = 10,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` lists the hit stretches as (first word, word after the last),
    merged and in order; ``n_hit`` counts their words; ``items`` holds the ids
    of the benchmark items that occur, as sorted strings. Clean documents have
    0 and empty lists. Null and empty texts have no words and are clean;
    repeated rows get the same result each; a null item id counts towards the
    hits but is not listed. Texts are scanned whole.
    """
    carried = Carried(docs)
    identity = {"id": F.col(carried[key]), "print": F.xxhash64(carried[text])}
    windows = _benchmark_windows(benchmark, item, item_text, width)
    shortest, lengths, size = windows.agg(F.min("length"), F.collect_set("length"), F.sum("length")).first()
    run = ((shortest or width) + 1) // 2
    near = F.broadcast if (size or 0) <= BROADCAST_RUNS else (lambda df: df)

    runs = windows.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.col("length") - run + 1), lambda i: F.xxhash64(F.slice("window", i, run)))).alias("run")
    ).distinct()
    words = carried.frame.select(*[c.alias(n) for n, c in identity.items()], normalised_words(F.col(carried[text])).alias("words"))
    probes = F.transform(
        F.sequence(F.lit(0), F.floor(F.size("words") / run).cast("int") - 1), lambda i: F.xxhash64(F.slice("words", i * run + 1, run))
    )
    found = (
        words.select("id", "print", "words", F.posexplode(F.when(F.size("words") >= run, probes)).alias("nth", "run"))
        .join(near(runs), "run")
        .withColumn("at", F.col("nth") * run)
        .withColumn("from", F.greatest(F.col("at") + run - width, F.lit(0)))
        .select("id", "print", "at", "from", F.slice("words", F.col("from") + 1, 2 * width - run).alias("around"))
    )
    # Each window length that can cover the run, at each start that does.
    tried = (
        found.withColumn("length", F.explode(F.array(*[F.lit(n) for n in sorted(lengths or [width])])))
        .withColumn("first", F.greatest(F.col("at") + run - F.col("length"), F.lit(0)))
        .withColumn("last", F.least(F.col("at"), F.col("from") + F.size("around") - F.col("length")))
        .filter("first <= last")
        .withColumn("start", F.explode(F.sequence("first", "last")))
        .withColumn("window", F.slice("around", F.col("start") - F.col("from") + 1, F.col("length")))
    )
    hits = (
        tried.join(near(windows.groupBy("window").agg(F.collect_set(F.col("item").cast("string")).alias("items"))), "window")
        .select("id", "print", "start", (F.col("start") + F.col("length")).alias("stop"), "items")
    )
    # Merge overlapping hits of a document.
    order = Window.partitionBy("id", "print").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    per_doc = (
        hits.withColumn("opens", F.when(F.col("start") <= reach, 0).otherwise(1))
        .withColumn("stretch", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "print", "stretch")
        .agg(F.struct(F.min("start").alias("first"), F.max("stop").alias("stop")).alias("span"), F.flatten(F.collect_set("items")).alias("items"))
        .groupBy("id", "print")
        .agg(
            F.sum(F.col("span.stop") - F.col("span.first")).alias("n_hit"),
            F.array_sort(F.collect_list("span")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .withColumnsRenamed({"id": "hit_id", "print": "hit_print"})
    )
    counted = carried.frame.withColumn("n_words", F.coalesce(F.regexp_count(carried[text], F.lit(WORD)), F.lit(0))).withColumns(identity)
    joined = counted.join(per_doc, F.col("id").eqNullSafe(F.col("hit_id")) & F.col("print").eqNullSafe(F.col("hit_print")), "left")
    return carried.restore(
        joined,
        n_words=F.col("n_words").cast("long"),
        n_hit=F.coalesce("n_hit", F.lit(0)).cast("long"),
        spans=F.coalesce("spans", F.array().cast("array<struct<first:int,stop:int>>")),
        items=F.coalesce("items", F.array().cast("array<string>")),
    )


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and the separators before them; everything else stays as it was."""
    pieces = F.regexp_extract_all(text, F.lit(WORD_WITH_LEAD), F.lit(0))
    starts = F.concat(F.array(F.lit(0)), spans["stop"])
    stops = F.concat(spans["first"], F.array(F.size(pieces)))
    kept = F.transform(F.arrays_zip(starts.alias("a"), stops.alias("b")), lambda s: F.array_join(F.slice(pieces, s["a"] + 1, s["b"] - s["a"]), ""))
    return F.concat(F.array_join(kept, ""), F.regexp_extract(text, AFTER_LAST_WORD, 0))


def decontaminate(docs: DataFrame, benchmark: DataFrame, drop_share: float = 0.5, text: str = "text", **names: object) -> DataFrame:
    """``docs`` with benchmark passages cut out, in the same columns.

    A document of which ``drop_share`` or more of the words are hit is dropped
    as a whole; from others only the hit stretches go. Clean documents,
    including null and empty texts, stay unchanged.
    """
    judged = contamination(docs, benchmark, text=text, **names)
    kept = judged.filter((F.col("n_hit") == 0) | (F.col("n_hit") < drop_share * F.col("n_words")))
    cut = F.when(F.col("n_hit") > 0, without_spans(F.col(text), F.col("spans"))).otherwise(F.col(text))
    return kept.withColumn(text, cut).select(*docs.columns)
