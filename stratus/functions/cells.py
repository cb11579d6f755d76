"""Column expressions for raw cells: missing values, numbers, repair, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning limits per numeric measure: kelvin, hPa and percent.
MEASURE_LIMITS = {"temperature": 350.0, "pressure": 1200.0, "humidity": 100.0}

# The numeric measures in the order reports list them, with their labels.
NUMERIC_MEASURES = ("temperature", "humidity", "pressure")
MEASURE_LABELS = {"temperature": "Temperature", "humidity": "Humidity",
                  "pressure": "Pressure"}

# The description measure and the topic that carries it.
DESCRIPTION_MEASURE = "weather_description"
DESCRIPTION_TOPIC = "weatherforecast"

# The exact description of a clear sky.
CLEAR_LABEL = "sky is clear"

# Repaired values are scaled to this many integer digits.
REPAIR_DIGITS = 3


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(cell: Column | str) -> Column:
    """True for an absent, empty or 'NaN' cell."""
    c = col_of(cell)
    return c.isNull() | (c == F.lit("")) | (c == F.lit("NaN"))


def cell_number(cell: Column | str) -> Column:
    """The cell as a double; null for missing cells. Malformed text fails."""
    c = col_of(cell)
    return F.when(is_missing(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def cell_label(cell: Column | str) -> Column:
    """The description text as written; null for an absent or empty cell."""
    c = col_of(cell)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string")).otherwise(c)


def measure_limit(measure: Column | str) -> Column:
    """The cleaning limit of a numeric measure, null for other measures."""
    m = col_of(measure)
    expr = F.lit(None).cast("double")
    for name, limit in MEASURE_LIMITS.items():
        expr = F.when(m == F.lit(name), F.lit(limit)).otherwise(expr)
    return expr


def measure_label(measure: Column | str) -> Column:
    m = col_of(measure)
    expr = F.lit(None).cast("string")
    for name, label in MEASURE_LABELS.items():
        expr = F.when(m == F.lit(name), F.lit(label)).otherwise(expr)
    return expr


def integer_digits(x: Column) -> Column:
    """Number of digits before the decimal point of a value >= 1."""
    return F.floor(F.log10(x)).cast("int") + F.lit(1)


def rescaled(x: Column) -> Column:
    """A mis-scaled reading brought back to three integer digits."""
    return x / F.pow(F.lit(10.0), integer_digits(x) - F.lit(REPAIR_DIGITS))


def repair_magnitude(x: Column | str, limit: Column | float, recheck: bool = False) -> Column:
    """Keep x <= limit; rescale x >= 1000 above it; otherwise null.

    With ``recheck`` a rescaled value that is still above the limit becomes
    null as well.
    """
    v = col_of(x)
    lim = limit if isinstance(limit, Column) else F.lit(float(limit))
    fixed = rescaled(v)
    if recheck:
        fixed = F.when(fixed <= lim, fixed)
    return (F.when(v.isNull(), F.lit(None).cast("double"))
            .when(v <= lim, v)
            .when(v >= F.lit(1000.0), fixed)
            .otherwise(F.lit(None).cast("double")))


def repair_class(x: Column | str, limit: Column | float) -> Column:
    """'missing', 'kept', 'rescaled' or 'nulled' for the repair rule."""
    v = col_of(x)
    lim = limit if isinstance(limit, Column) else F.lit(float(limit))
    return (F.when(v.isNull(), F.lit("missing"))
            .when(v <= lim, F.lit("kept"))
            .when(v >= F.lit(1000.0), F.lit("rescaled"))
            .otherwise(F.lit("nulled")))
