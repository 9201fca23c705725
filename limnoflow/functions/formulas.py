"""Multi-step column calculations, defined independently of the DataFrames they apply to.

Every operator in a column expression is a round trip to the JVM, and the lake physics expressions
contain thousands. Functions that return these formulas are cached so that a streaming query does
not rebuild them for every micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

Formulas = Sequence[dict[str, Column]]


def with_formulas(df: DataFrame, formulas: Formulas) -> DataFrame:
    """Add each group of columns in order. A group may reference columns from earlier groups."""
    return reduce(lambda acc, columns: acc.withColumns(columns), formulas, df)
