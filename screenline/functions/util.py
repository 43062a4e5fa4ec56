"""Small helpers shared by the column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """A Column from a Column or a column name."""
    return c if isinstance(c, Column) else F.col(c)
