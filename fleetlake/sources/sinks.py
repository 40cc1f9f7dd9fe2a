"""Writers and round-trip readers for the loop's tables.

Partitioned writes use dynamic partition overwrite, so a rerun replaces only
the partitions it writes. CAN signals are exported as one CSV file with a
header per vehicle and UTC date, in the on-vehicle export format.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Parquet write; with ``partition_by`` only the written partitions are replaced."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    write_table(df, path, partition_by, mode="append")


def write_sorted_by_date(df: DataFrame, path: str, date_col: str, sort_cols: list[str]) -> None:
    """Partition by date and sort rows inside every file by ``sort_cols``.

    Ranges of the sort order are dealt to the tasks, so a busy date is spread over many of them.
    """
    (
        df.repartitionByRange(date_col, *sort_cols)
        .sortWithinPartitions(date_col, *sort_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


ALERT_SCHEMA = "event_id string, vehicle_id string, alert_type string, severity string, matches long, score int"


def write_alerts(alerts: DataFrame, folder: str, source: str) -> None:
    """Put the alerts of one job into the alert table ``<folder>/alerts``, in place of those of its earlier run.

    All jobs share this table and its columns; one that an alert lacks is null.
    Each job has its own partition ``source``, so none touches the alerts of another.
    """
    fields = [f.split() for f in ALERT_SCHEMA.split(", ")]
    rows = alerts.select(*[(F.col(name) if name in alerts.columns else F.lit(None)).cast(kind).alias(name) for name, kind in fields])
    rows.write.mode("overwrite").parquet(f"{folder}/alerts/source={source}")


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts of all jobs that write to ``folder``."""
    return spark.read.schema(f"{ALERT_SCHEMA}, source string").parquet(f"{folder}/alerts")


CAN_CSV_COLUMNS = (
    "timestamp_ms",
    "vehicle_speed_kmh",
    "longitudinal_accel_mps2",
    "lateral_accel_mps2",
    "brake_pedal_pos_pct",
    "steering_angle_deg",
    "autopilot_status",
    "takeover_request",
)
CAN_CSV_HEADER = ",".join(CAN_CSV_COLUMNS)
# Decimals of each float field in the export.
CAN_CSV_DECIMALS = {
    "vehicle_speed_kmh": 1,
    "longitudinal_accel_mps2": 2,
    "lateral_accel_mps2": 2,
    "brake_pedal_pos_pct": 1,
    "steering_angle_deg": 1,
}

CAN_CSV_SCHEMA = T.StructType(
    [
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("vehicle_speed_kmh", T.DoubleType()),
        T.StructField("longitudinal_accel_mps2", T.DoubleType()),
        T.StructField("lateral_accel_mps2", T.DoubleType()),
        T.StructField("brake_pedal_pos_pct", T.DoubleType()),
        T.StructField("steering_angle_deg", T.DoubleType()),
        T.StructField("autopilot_status", T.StringType()),
        T.StructField("takeover_request", T.BooleanType()),
    ]
)


def _fixed_udf(decimals: int):
    """Arrow-batched formatter: fixed-point text of the exact binary value, ties to even.

    Spark's own formatting rounds half up on the shortest decimal form, which
    differs from exact rounding on values such as 2.675, so this one helper
    runs in Python. Nulls and NaN are handled on the JVM side.
    """
    from pyspark.sql.functions import pandas_udf

    fmt = f"{{:.{decimals}f}}"

    @pandas_udf("string")
    def fixed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: "" if pd.isna(v) else fmt.format(float(v)))

    return fixed


def _field(c: Column, decimals: int) -> Column:
    return F.when(c.isNull(), F.lit("")).when(F.isnan(c), F.lit("nan")).otherwise(_fixed_udf(decimals)(c))


def can_fields(frames: DataFrame) -> list[Column]:
    """The eight export fields of a frame row as text, in header order."""
    takeover = F.when(F.col("takeover_request"), F.lit("True")).when(~F.col("takeover_request"), F.lit("False")).otherwise(F.lit(""))
    fields = [F.coalesce(F.col("timestamp_ms").cast("string"), F.lit(""))]
    fields += [_field(F.col(c), d) for c, d in CAN_CSV_DECIMALS.items()]
    fields += [F.coalesce(F.col("autopilot_status"), F.lit("")), takeover]
    return [f.alias(name) for f, name in zip(fields, CAN_CSV_COLUMNS)]


def can_line(frames: DataFrame) -> Column:
    """The export line of a frame row."""
    return F.concat_ws(",", *can_fields(frames))


def can_csv_lines(frames: DataFrame) -> DataFrame:
    """One export line per distinct frame, with its fields as text columns ``f_<name>``."""
    distinct = frames.dropDuplicates(["seq"])
    fields = can_fields(distinct)
    staged = distinct.select("vehicle_id", "seq", *[f.alias(f"f_{n}") for f, n in zip(fields, CAN_CSV_COLUMNS)])
    return staged.withColumn("line", F.concat_ws(",", *[F.col(f"f_{n}") for n in CAN_CSV_COLUMNS]))


def write_can_csv(lines: DataFrame, path: str) -> None:
    """One CSV file with the export header per vehicle and UTC date."""
    ts = F.col("f_timestamp_ms").cast("long")
    staged = lines.withColumn("frame_date", F.to_date(F.timestamp_millis(ts))).withColumn("_ts", ts)
    (
        staged.repartition("vehicle_id", "frame_date")
        .sortWithinPartitions("_ts", "seq")
        .select("vehicle_id", "frame_date", *[F.col(f"f_{n}").alias(n) for n in CAN_CSV_COLUMNS])
        .write.mode("overwrite")
        .partitionBy("vehicle_id", "frame_date")
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_can_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported CAN CSV files back with the declared schema."""
    return (
        spark.read.schema(CAN_CSV_SCHEMA)
        .option("header", True)
        .option("nanValue", "nan")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
