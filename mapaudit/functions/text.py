"""Number and report formatting as native column expressions.

Two number formats are used by the exports:

* `six_decimals`: exactly six decimals, rounding half away from zero from the
  shortest decimal form of the double (57.5961525 gives 57.596153 and
  -14.0027055 gives -14.002706). This is what `format_string("%.6f")` does.
* `shortest_decimal`: the shortest plain decimal that reads back as the same
  double, with at least one decimal (12.5, 3.0, 0.0001). Spark's own cast to
  string switches to exponent notation outside [1e-3, 1e7) and, on some Java
  versions, is not always the shortest, so this one runs as a vectorised
  pandas function on Arrow batches. It is only used to render final results
  (reports and layer texts), never inside an aggregation or a join.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapaudit.functions import numbers

# Executors receive the formatter by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(numbers)

_shortest = F.pandas_udf(numbers.shortest_decimal_series, T.StringType())


def six_decimals(x: Column) -> Column:
    return F.format_string("%.6f", x)


def shortest_decimal(x: Column) -> Column:
    """Shortest round-trip plain decimal of a double; 'NaN' for NaN, null for null."""
    return F.when(x.isNotNull(), _shortest(x.cast("double")))


def percent_text(x: Column) -> Column:
    """A percentage for a report: shortest decimal, 'NaN' for a zero divisor (null)."""
    return F.coalesce(shortest_decimal(x), F.lit("NaN"))


def digits(x: Column) -> Column:
    """An integer in plain digits."""
    return x.cast("bigint").cast("string")


def lines(*parts: Column) -> Column:
    """Join report lines with a newline, without a leading or trailing one."""
    return F.concat_ws("\n", *parts)
