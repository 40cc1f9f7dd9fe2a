"""Array math with higher-order functions (no Python in the task)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def predictive_entropy(predictions: Column) -> Column:
    """Normalised entropy of the column means of a samples x classes matrix.

    ``-sum(p * ln(p + 1e-10)) / ln(C)`` with C the length of the first sample;
    null for a null or empty matrix or fewer than two classes.
    """
    n = F.size(predictions)
    classes = F.size(F.try_element_at(predictions, F.lit(1)))
    means = F.transform(
        F.sequence(F.lit(1), F.greatest(classes, F.lit(1))),
        lambda j: F.aggregate(
            predictions,
            F.lit(0.0),
            lambda acc, row: acc + F.coalesce(F.try_element_at(row, j), F.lit(0.0)),
        )
        / n,
    )
    total = F.aggregate(means, F.lit(0.0), lambda acc, p: acc - p * F.log(p + F.lit(1e-10)))
    ok = predictions.isNotNull() & (n > 0) & (classes >= 2)
    return F.when(ok, total / F.log(classes.cast("double")))
