"""Random shards of a table that does not fit in memory: a two-pass external shuffle.

Pass one scatters the records by a seeded hash into buckets small enough for
memory. Pass two shuffles every bucket by Fisher-Yates (Spark's ``shuffle``)
and writes it. Buckets laid end to end are one random order of the table,
which is dealt out to the shards like cards, so shard sizes differ by one row
at most and every shard is itself a random sample in random order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.frames import Carried
from fleetlake.session import materialize

#: Up to so many buckets, their offsets (16 bytes each) are sent to every task.
BROADCAST_BUCKETS = 1_000_000


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = 16,
    seed: int = 20_240_607,
    key: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Every record with its ``shard`` (0 to ``shards`` - 1) and its ``slot`` there (0, 1, ... without gaps).

    A record's bucket follows from the seed, its ``key`` and its ``text``, so
    neither a key nor a text that many rows share fills one bucket. Null keys
    and null or empty texts are records like any other; repeated rows are all
    kept. An empty table gives an empty result. The shuffled buckets are
    written once under the shared folder, so offsets are counted over exactly
    the rows that are returned.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(shards, math.ceil(size / bucket_bytes))

    carried = Carried(docs)
    columns = carried.frame.columns
    draw = F.xxhash64(F.lit(seed), F.col(carried[key]), F.col(carried[text]))
    piles = (
        carried.frame.withColumn("draw", draw)
        .withColumn("bucket", F.pmod("draw", F.lit(buckets)))
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", "draw")
        .groupBy("bucket")
        .agg(F.collect_list(F.struct(*columns)).alias("pile"))
        .sortWithinPartitions("bucket")
    )
    shuffled = piles.select("bucket", F.posexplode(F.shuffle("pile", seed)).alias("place", "record"))
    written = materialize(shuffled.select("bucket", "place", "record.*"), "shuffled-buckets")

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    if buckets <= BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    position = F.col("offset") + F.col("place")
    return carried.restore(
        written.join(offsets, "bucket"),
        shard=(position % shards).cast("int"),
        slot=F.floor(position / shards).cast("long"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one folder ``shard=<n>`` of Parquet files, every file in slot order.

    The rows of a shard are spread over tasks by ranges of slots.
    """
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .mode("errorifexists")
        .parquet(path)
    )
