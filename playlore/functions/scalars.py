"""Scalar and aggregate column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, least, lit, sqrt

# Similarities and scores are ranked at nine decimals, so that summation order cannot reorder ties.
RANK_PRECISION = 1e-9


def song_label() -> Column:
    """Return ``title - artist_name``, or null if either is null."""
    return expr("concat(title, ' - ', artist_name)")


def rank_key(column: str) -> Column:
    """Quantize a number to units of ``RANK_PRECISION``; sorts like ``round``, but is faster."""
    return expr(f"rint({column} * {round(1 / RANK_PRECISION)}D)")


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clamp a non-null number to the range ``[low, high]``."""
    return least(greatest(value, lit(float(low))), lit(float(high)))


def power_of_two_floor(column: str) -> Column:
    """Round a count down to a power of two; 0 stays 0."""
    return expr(f"if({column} = 0, 0L, shiftleft(1L, length(bin({column})) - 1))")


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return an aggregate for the root-mean-square error of ``prediction`` against ``rating``."""
    error = (col(prediction) if isinstance(prediction, str) else prediction) - col(
        "rating"
    )
    return sqrt(avg(error * error))


def stable_sum(column: str, magnitude: float) -> Column:
    """Sum values on the order of ``magnitude`` as decimals, so row order has no effect."""
    return (
        F.sum((col(column) / magnitude).cast("decimal(38, 20)")).cast("double")
        * magnitude
    )


def sql_double(value: float) -> str:
    """Format a finite float as a SQL double literal without loss of precision."""
    return f"({float(value)!r}D)"
