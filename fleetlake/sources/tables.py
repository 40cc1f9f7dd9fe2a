"""Reading the fleet tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "frames",
    "sensor_samples",
    "trigger_events",
    "event_messages",
    "detections",
    "annotations",
    "outcomes",
    "training_log",
    "fleet",
    "trajectories",
    "mc_predictions",
    "lane_map",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).frames``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
