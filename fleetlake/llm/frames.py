"""Carry a caller's columns through an operator without name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Carried:
    """A DataFrame whose columns have positional names (``in_0``, ``in_1``, ...) while an operator works on it.

    The operator may then add any column of its own. ``restore`` gives the
    caller's names back; a column the operator returns replaces an input
    column of the same name.
    """

    def __init__(self, df: DataFrame):
        self.names = df.columns
        self.frame = df.toDF(*[f"in_{i}" for i in range(len(self.names))])

    def __getitem__(self, name: str) -> str:
        return f"in_{self.names.index(name)}"

    def restore(self, df: DataFrame, **added: Column) -> DataFrame:
        new = {name.lower() for name in added}
        kept = [F.col(f"in_{i}").alias(name) for i, name in enumerate(self.names) if name.lower() not in new]
        return df.select(*kept, *[column.alias(name) for name, column in added.items()])
