"""Per-vehicle ordered computations that do not put a whole vehicle in one task.

A window partitioned only by ``vehicle_id`` sends all of a vehicle's rows to
one task; a test or fleet vehicle holding a third of the data would then run
on a single core. These helpers split each vehicle's history into pieces and
copy just enough neighbouring rows ("halo" rows) into each piece that every
window result is exact:

* ``number_rows`` gives every row its zero-based position in the vehicle's
  order, from per-(vehicle, time chunk) counts and running offsets.
* ``row_blocks`` cuts the numbered rows into blocks of fixed size and copies
  the last ``halo`` rows of each block into the next, so a trailing
  ``rowsBetween(-halo, 0)`` frame inside a block equals the frame over the
  whole history.
* ``time_blocks`` does the same for trailing time ranges: rows in the last
  ``width_ms`` of a time bucket are copied into the next bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import materialize

HOUR_MS = 3_600_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def chunk_of(time_ms: Column, chunk_ms: int = HOUR_MS) -> Column:
    return F.floor(time_ms / chunk_ms).cast("long")


def number_rows(
    df: DataFrame,
    key: str,
    time_col: str,
    order: Sequence[str],
    out: str = "rn",
    chunk_ms: int = HOUR_MS,
    distinct_on: str | None = None,
) -> DataFrame:
    """Add ``out``: the row's zero-based position within its ``key`` in ``order``.

    ``order`` must start with ``time_col`` so that time chunks are contiguous in
    the order. Work is spread over (key, chunk) groups; only the small table of
    chunk counts is scanned per key. With ``distinct_on``, rows repeating the
    previous row's value of that column (exact copies, adjacent in the order)
    are dropped in the same sorted pass.
    """
    chunked = df.withColumn("_chunk", chunk_of(F.col(time_col), chunk_ms))
    w = Window.partitionBy(key, "_chunk").orderBy(*_cols(order))
    rows = chunked
    if distinct_on:
        prev = F.lag(distinct_on).over(w)
        rows = rows.withColumn("_prev", prev).filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(distinct_on))).drop("_prev")
        counted = chunked.select(key, "_chunk", distinct_on).distinct()
    else:
        counted = chunked.select(key, "_chunk")
    local = rows.withColumn("_local", F.row_number().over(w) - 1)
    counts = counted.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    joined = local.join(offsets, [key, "_chunk"], "inner").withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
    return joined.drop("_chunk", "_local", "_offset")


def _with_halo(df: DataFrame, part: str, base: Column, spills: Column) -> DataFrame:
    """One pass: each row goes to ``base``; rows where ``spills`` also go to ``base + 1`` as halo."""
    targets = F.when(spills, F.array(base, base + 1)).otherwise(F.array(base))
    return (
        df.withColumn("_home", base)
        .withColumn(part, F.explode(targets))
        .withColumn("_halo", F.col(part) != F.col("_home"))
        .drop("_home")
    )


def row_blocks(df: DataFrame, rn: str, halo: int, block_rows: int = 100_000) -> DataFrame:
    """Assign ``_block`` = rn div block_rows and add halo copies (``_halo`` true) of each block's last rows.

    Windows should then be ``partitionBy(key, '_block').orderBy(rn)``, framed at
    most ``halo`` rows back; drop ``_halo`` rows afterwards.
    """
    if halo >= block_rows:
        raise ValueError("halo must be smaller than the block")
    base = F.floor(F.col(rn) / block_rows).cast("long")
    spills = F.pmod(F.col(rn), F.lit(block_rows)) >= block_rows - halo
    return _with_halo(df, "_block", base, spills)


def time_blocks(df: DataFrame, time_ms: str, width_ms: int, bucket_ms: int = 6 * HOUR_MS) -> DataFrame:
    """Assign ``_bucket`` = time div bucket_ms and copy rows within ``width_ms`` of the next bucket into it.

    A trailing ``rangeBetween(-width_ms, 0)`` window partitioned by (key,
    ``_bucket``) is then exact for the non-halo rows.
    """
    if width_ms > bucket_ms:
        raise ValueError("window wider than the bucket")
    base = F.floor(F.col(time_ms) / bucket_ms).cast("long")
    spills = F.col(time_ms) >= (base + 1) * bucket_ms - width_ms
    return _with_halo(df, "_bucket", base, spills)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    order: Sequence[str],
    width_ms: int,
    values: Sequence[str] = (),
    bucket_ms: int = 6 * HOUR_MS,
) -> DataFrame:
    """Add ``previous``: time (``time_ms``) and ``values`` of the row before in ``order``, which starts with the time.

    It is null where the rows with the same ``keys`` have none at most ``width_ms``
    earlier. A key's rows are spread over tasks by their time.
    """
    w = Window.partitionBy(*keys, "_bucket").orderBy(*_cols(order))
    before = F.lag(F.struct(F.col(time_ms).alias("time_ms"), *values)).over(w)
    found = time_blocks(df, time_ms, width_ms, bucket_ms).withColumn("previous", before).filter(~F.col("_halo")).drop("_bucket", "_halo")
    return found.withColumn("previous", F.when(F.col(time_ms) - F.col("previous.time_ms") <= width_ms, F.col("previous")))


def trailing_sums(
    df: DataFrame,
    key: str,
    time_ms: str,
    tiebreak: str,
    measures: dict[str, Column],
    width_ms: int,
    bucket_ms: int = 6 * HOUR_MS,
) -> DataFrame:
    """For every row, sums of ``measures`` over its key's rows with time in [t - width, t]
    that come no later in (time, tiebreak) order, the row itself included.

    Range frames take in later rows that share the timestamp, so their values
    are subtracted with a window over (key, time).
    """
    staged = df
    for name, expr in measures.items():
        staged = staged.withColumn(f"_m_{name}", expr.cast("long"))
    staged = time_blocks(staged, time_ms, width_ms, bucket_ms)
    # Two running sums are incremental; a moving range frame would re-add the
    # whole window for every row. Their difference is the window [t - width, t].
    upto = Window.partitionBy(key, "_bucket").orderBy(F.col(time_ms)).rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key, "_bucket").orderBy(F.col(time_ms)).rangeBetween(Window.unboundedPreceding, -(width_ms + 1))
    later_ties = (
        Window.partitionBy(key, "_bucket", time_ms)
        .orderBy(F.col(tiebreak))
        .rowsBetween(1, Window.unboundedFollowing)
    )
    out = staged
    for name in measures:
        m = F.col(f"_m_{name}")
        window_sum = F.sum(m).over(upto) - F.coalesce(F.sum(m).over(before), F.lit(0)) - F.coalesce(F.sum(m).over(later_ties), F.lit(0))
        out = out.withColumn(name, window_sum.cast("long"))
    return out.filter(~F.col("_halo")).drop("_bucket", "_halo", *[f"_m_{n}" for n in measures])


def prefix_totals(
    df: DataFrame,
    key: str,
    time_col: str,
    order: Sequence[str],
    measures: dict[str, tuple[Column, str]],
    inclusive: bool = True,
    chunk_ms: int = HOUR_MS,
) -> DataFrame:
    """Running ``sum`` or ``max`` of measures over each key's rows in ``order``.

    ``measures`` maps an output name to (expression, 'sum' | 'max'). With
    ``inclusive`` the row itself counts; otherwise only earlier rows do (null
    when there are none). Totals are built from per-(key, chunk) running values
    plus the totals of earlier chunks, so no key is processed by one task.
    """
    agg_fn = {"sum": F.sum, "max": F.max}
    staged = df.withColumn("_chunk", chunk_of(F.col(time_col), chunk_ms))
    for name, (expr, _) in measures.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    w = Window.partitionBy(key, "_chunk").orderBy(*_cols(order))
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = staged
    for name, (_, how) in measures.items():
        local = local.withColumn(f"_l_{name}", agg_fn[how](f"_v_{name}").over(frame))
    chunk_totals = staged.groupBy(key, "_chunk").agg(
        *[agg_fn[how](f"_v_{name}").alias(f"_t_{name}") for name, (_, how) in measures.items()]
    )
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_totals.select(
        key, "_chunk", *[agg_fn[how](f"_t_{name}").over(earlier).alias(f"_o_{name}") for name, (_, how) in measures.items()]
    )
    out = local.join(offsets, [key, "_chunk"], "inner")
    for name, (_, how) in measures.items():
        lo, off = F.col(f"_l_{name}"), F.col(f"_o_{name}")
        if how == "sum":
            value = F.coalesce(lo, F.lit(0)) + F.coalesce(off, F.lit(0))
            if not inclusive:
                value = F.when(lo.isNotNull() | off.isNotNull(), value)
        else:
            value = F.greatest(lo, off)
        out = out.withColumn(name, value)
    drop = ["_chunk"] + [f"_{p}_{n}" for n in measures for p in ("v", "l", "o")]
    return out.drop(*drop)


def global_rank(df: DataFrame, bucket: Column | None, order: Sequence[str | Column], out: str = "pos") -> DataFrame:
    """Zero-based position of every row in ``order`` over the whole DataFrame, plus ``_n`` (row count).

    A window without a partition would run in one task. Instead rows are
    ranked within buckets that do not decrease along ``order`` and shifted by
    the sizes of earlier buckets; only the small bucket-count table is ordered
    as a whole. With ``bucket=None`` the buckets are the partitions of a range
    repartitioning on ``order``, whose bounds come from a sample, so even keys
    with long common prefixes are spread evenly.
    """
    if bucket is None:
        # Stored once: computed a second time, the ranges could differ from those that were counted.
        staged = materialize(df.repartitionByRange(*_cols(order)).withColumn("_rb", F.spark_partition_id().cast("long")), "rank_ranges")
    else:
        staged = df.withColumn("_rb", bucket)
    local = staged.withColumn("_local", F.row_number().over(Window.partitionBy("_rb").orderBy(*_cols(order))) - 1)
    counts = staged.groupBy("_rb").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_rb",
        F.coalesce(F.sum("_c").over(Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(F.lit(1))).alias("_n"),
    )
    return (
        local.join(offsets, "_rb")
        .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_rb", "_local", "_off")
    )
