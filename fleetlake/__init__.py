"""fleetlake: a Spark-native data loop for vehicle fleet telemetry.

Frames and sensor samples flow through a three-layer trigger funnel into
packaged events; events feed windowed statistics, alerts and vehicle health,
an ETL with validation, scenario mining, annotation routing, dataset building
and model release checks. Every operator is a function over DataFrames or
Columns, so batch and streaming forms share the same expressions.
"""

from fleetlake.config import DEFAULT, LEGACY, Thresholds

__all__ = ["DEFAULT", "LEGACY", "Thresholds"]
