"""Scalar metrics: dew point, rounding, labels, heat colours, guards."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulseboard.functions import metrics as M


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "x double").select(expr(F.col("x"))).first()[0]


@pytest.mark.parametrize("t,h,c,f", [(22, 55, 12.535826, 54.564487), (25, 60, 16.684250, 62.031649),
                                     (20, 100, 20.0, 68.0)])
def test_dew_point(spark, t, h, c, f):
    row = spark.createDataFrame([(float(t), float(h))], "t double, h double").select(
        M.dew_point_c(F.col("t"), F.col("h")).alias("c")).first()
    assert row.c == pytest.approx(c, abs=1e-6)
    assert row.c * 9 / 5 + 32 == pytest.approx(f, abs=1e-6)


def test_dew_point_needs_positive_humidity(spark):
    row = spark.createDataFrame([(20.0, 0.0), (20.0, -3.0)], "t double, h double").select(
        M.dew_point_c(F.col("t"), F.col("h"))).collect()
    assert [r[0] for r in row] == [None, None]


@pytest.mark.parametrize("x,want", [(1.005, 1.01), (-1.005, -1.0), (2.675, 2.68), (55.125, 55.13)])
def test_round_text_half_up(spark, x, want):
    assert _one(spark, lambda c: M.round_half_up_text(c, 2), x) == want


@pytest.mark.parametrize("x,want", [(72.494, "72"), (72.496, "73"), (72.5, "73"), (-2.5, "-3"),
                                    (-0.2, "-0"), (None, None)])
def test_labels(spark, x, want):
    assert _one(spark, M.label, x) == want


@pytest.mark.parametrize("t,color", [(20, "#51ccff"), (22, "#6fbefd"), (26, "#aca2c3"),
                                     (30, "#e88589"), (45, "#ff1a00")])
def test_heat_colors(spark, t, color):
    assert _one(spark, M.heat_color, float(t)) == color


@pytest.mark.parametrize("c,p,t,want", [(2, 112.0, 46.0, (73.4, 56.734407, 56.0)),
                                        (0, 112.0, 46.0, (None, None, None)),
                                        (2, 112.0, 0.0, (None, None, 56.0)),
                                        (2, 0.0, 46.0, (73.4, None, None))])
def test_guards(spark, c, p, t, want):
    row = spark.createDataFrame([(c, p, t)], "c long, p double, t double").select(
        *M.guarded_metrics(F.col("c"), F.col("p"), F.col("t"))).first()
    for got, exp in zip(row, want):
        assert (got is None) if exp is None else got == pytest.approx(exp, abs=1e-6)
