"""Property tests: many generated inputs per Spark run, checked against plain Python."""

from __future__ import annotations

from decimal import ROUND_FLOOR, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseboard.functions import metrics as M
from pulseboard.operators import visits


def python_fields(line: str) -> list[str]:
    """Split at commas and drop empty fields at the end."""
    if "," not in line:
        return [line]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# Made-up lines over a small alphabet that hits commas, blanks and non-ASCII.
LINES = st.lists(st.text(alphabet=["a", ",", " ", "é", "1", "."], max_size=14),
                 min_size=50, max_size=200)


@settings(max_examples=3, deadline=None)
@given(LINES)
def test_field_count_matches_plain_split(spark, lines):
    df = spark.createDataFrame([("o", i, v) for i, v in enumerate(lines)],
                               "object_key string, line_no long, value string")
    got = {r.line_no: r.n_fields for r in visits.split_lines(df).collect()}
    assert got == {i: len(python_fields(v)) for i, v in enumerate(lines)}


def half_up(x: float, places: int) -> float:
    q = Decimal(1).scaleb(-places)
    return float(((Decimal(repr(x)) + q / 2) / q).to_integral_value(ROUND_FLOOR) * q)


MEANS = st.lists(st.one_of(
    st.floats(min_value=-200, max_value=200, allow_nan=False),
    st.integers(min_value=-200000, max_value=200000).map(lambda n: n / 1000),
    st.integers(min_value=-20000, max_value=20000).map(lambda n: n / 200)),
    min_size=100, max_size=400)


@settings(max_examples=3, deadline=None)
@given(MEANS)
def test_text_rounding_matches_shortest_repr(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")
    rows = df.select("i", M.round_half_up_text(F.col("x"), 1).alias("r1"),
                     M.round_half_up_text(F.col("x"), 2).alias("r2")).collect()
    for r in rows:
        x = values[r.i]
        assert (r.r1, r.r2) == (half_up(x, 1), half_up(x, 2)), x
