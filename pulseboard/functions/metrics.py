"""Board and detail-chart metrics derived from per-region aggregates.

Aggregates carry *sums* of pressure (relative humidity in percent) and
temperature (Celsius) over ``count`` readings.  Everything here is a built-in
column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Magnus-formula coefficients for the dew point over water (degrees Celsius).
MAGNUS_B = 17.27
MAGNUS_C = 237.7

#: Heat-scale colour stops: the mean temperature 22 C maps to rgb(111,190,253)
#: and 30 C to rgb(232,133,137); other means extrapolate linearly.
HEAT_LOW_C = 22.0
HEAT_HIGH_C = 30.0
HEAT_LOW_RGB = (111, 190, 253)
HEAT_HIGH_RGB = (232, 133, 137)


def mean_or_sum(total: Column, count: Column) -> Column:
    """``total / count``, or ``total`` itself when ``count`` is 0."""
    return F.when(count == 0, total.cast("double")).otherwise(F.try_divide(total, count))


def fahrenheit(celsius: Column) -> Column:
    return celsius * F.lit(9) / F.lit(5) + F.lit(32)


def dew_point_c(t: Column, h: Column) -> Column:
    """Magnus dew point; NULL when ``h <= 0`` or the formula's denominator is 0."""
    g = F.try_divide(F.lit(MAGNUS_B) * t, F.lit(MAGNUS_C) + t) \
        + F.log(F.try_divide(h, F.lit(100.0)))
    dp = F.try_divide(F.lit(MAGNUS_C) * g, F.lit(MAGNUS_B) - g)
    return F.when((h > 0) & (F.lit(MAGNUS_B) - g != 0), dp)


def round_half_up_text(x: Column, places: int) -> Column:
    """Round the shortest decimal text of a double, ties toward +infinity.

    Casting a double to decimal goes through its shortest text form, so 1.005
    becomes exactly 1.005 and rounds to 1.01; -1.005 rounds to -1.00.
    """
    half = F.lit(f"0.{'0' * places}5").cast(f"decimal({places + 2},{places + 1})")
    rounded = F.floor(x.try_cast("decimal(36,18)") + half, places).cast("double")
    return F.coalesce(rounded, x)  # too large to have decimals


def label(x: Column, suffix: str = "") -> Column:
    """Whole-number label: x to 2 places (ties up), then to 0 places (ties away from 0).

    A negative value that rounds to 0 is written ``-0``.  NULL stays NULL.
    """
    y = F.floor(x * F.lit(100) + F.lit(0.5)) / F.lit(100.0)
    # From here on a double has no decimals, and hundredths of it overflow a long.
    whole = F.when(F.abs(x) < F.lit(1e15), F.round(y, 0)).otherwise(x).try_cast("decimal(38,0)")
    text = F.when((y < 0) & (whole == 0), F.lit("-0")).otherwise(whole.cast("string"))
    return F.when(x.isNotNull(), F.concat(text, F.lit(suffix)))


def heat(avg_temperature: Column) -> Column:
    return (avg_temperature - F.lit(HEAT_LOW_C)) / F.lit(HEAT_HIGH_C - HEAT_LOW_C)


def heat_color(avg_temperature: Column) -> Column:
    """``#rrggbb`` on the heat scale: channels rounded ties up, clipped to 0..255."""
    h = heat(avg_temperature)
    chans = []
    for a, b in zip(HEAT_LOW_RGB, HEAT_HIGH_RGB):
        v = F.floor(F.lit(float(a)) + F.lit(float(b - a)) * h + F.lit(0.5))
        chans.append(F.least(F.greatest(v, F.lit(0)), F.lit(255)).cast("int"))
    return F.format_string("#%02x%02x%02x", *chans)


def guarded_metrics(count: Column, pressure: Column, temperature: Column) -> list[Column]:
    """Detail-chart metrics with their guards: temperature_f, dew_point_f, humidity.

    A metric is NULL when the count is 0, when its own sum is exactly 0 (the
    chart treats that as missing), and for the dew point also when the mean
    humidity is not positive.
    """
    has_t = (count != 0) & (temperature != 0)
    has_p = (count != 0) & (pressure != 0)
    t = F.try_divide(temperature, count)
    h = F.try_divide(pressure, count)
    temp_f = F.when(has_t, fahrenheit(t))
    dew_f = F.when(has_t & has_p & (h > 0), fahrenheit(dew_point_c(t, h)))
    humidity = F.when(has_p, h)
    return [temp_f.alias("temperature_f"), dew_f.alias("dew_point_f"), humidity.alias("humidity")]
