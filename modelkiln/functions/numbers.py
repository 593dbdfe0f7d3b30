"""Arithmetic and numeric parsing helpers that treat invalid values as missing."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, point, exponent and surrounding spaces.
DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"

# Precision for threshold comparisons, so that summation order cannot change the outcome.
COMPARISON_DECIMALS = 9


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def parse_decimal(cell: Column) -> Column:
    """Parse a string as a finite double; null for non-numeric text and missing-value markers."""
    return F.when(
        cell.rlike(rf"\A{DECIMAL_PATTERN}\z"), finite_or_null(cell.try_cast("double"))
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_for_comparison(value: Column | str) -> Column:
    """Round a value to the precision used for threshold comparisons."""
    return F.round(value, COMPARISON_DECIMALS)


def draw(seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic, uniformly distributed 64-bit hash of the seed and key columns."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *key_cols)


def create_rng(*seeds: int) -> np.random.Generator:
    """Create a random number generator for use in a task, seeded only by ``seeds``."""
    return np.random.default_rng([seed % 2**64 for seed in seeds])
