"""Numeric conversions used by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.util import as_col

# Whole-number storage type of the refresh profile's numeric columns.
WHOLE = "decimal(18,0)"


def whole_number(x) -> Column:
    """Round to a whole number, halves away from zero, as ``decimal(18,0)``.

    NULL, NaN and values beyond 18 digits give NULL.
    """
    x = as_col(x)
    return F.round(x, 0).try_cast(WHOLE)
