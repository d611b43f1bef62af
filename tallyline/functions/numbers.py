"""Numeric helpers. Parsing is strict because a plain cast also accepts padding, ``NaN``, ``inf`` and ``12d``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, shiftright, when

_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null on invalid input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number such as ``45.``, ``.5`` or ``9.2E1`` as a double. Return null otherwise."""
    value = text.try_cast("double")
    # Adding 0 or null also normalizes -0.0 and keeps the cast out of a branch, where it would be re-evaluated.
    return value + when((F.abs(value) < math.inf) & text.rlike(_NUMBER_PATTERN), 0.0)


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0 so that results do not depend on row order."""
    return value + 0.0


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty. Even sizes average the two middle values."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
