"""Number formats against Python's own shortest and decimal rounding."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mapaudit.functions.text import shortest_decimal, six_decimals

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def plain(x: float) -> str:
    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


@SETTINGS
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e9, max_value=1e9),
                min_size=50, max_size=200))
def test_shortest_decimal_reads_back_and_matches_repr(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", shortest_decimal(df.x).alias("s")).collect():
        assert float(row.s) == row.x
        assert row.s == plain(row.x)


@SETTINGS
@given(st.lists(st.integers(min_value=-1_800_000_000, max_value=1_800_000_000), min_size=50,
                max_size=200))
def test_six_decimals_round_the_shortest_form_half_up(spark, stored):
    values = [s / 1e7 for s in stored]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", six_decimals(df.x).alias("s")).collect():
        assert row.s == str(Decimal(repr(row.x)).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert [r.s for r in df.select(shortest_decimal(df.x).alias("s")).collect()] == [None, "NaN"]
