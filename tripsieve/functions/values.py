"""Helpers for missing values, non-finite values and the binary representation of doubles."""

import math
import operator
import sys
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOATING_TYPES = ("float", "double")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_finite(value: Column) -> Column:
    """Return whether a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def binary_exponent(value: Column) -> Column:
    """Return e such that 2^e <= abs(value) < 2^(e + 1) for a finite double, or -1022 for zero and subnormals."""
    magnitude = F.greatest(F.abs(value), F.lit(sys.float_info.min))
    estimate = F.least(F.rint(F.log2(magnitude)), F.lit(sys.float_info.max_exp - 1))
    return estimate.cast("int") - (magnitude < F.pow(2, estimate)).cast("int")


def is_complete(types: Mapping[str, str]) -> Column:
    """Return whether none of the columns in ``types`` is null or NaN."""
    null_checks = [f"`{name}` IS NOT NULL" for name in types]
    nan_checks = [
        f"NOT isnan(`{name}`)"
        for name, dtype in types.items()
        if dtype in FLOATING_TYPES
    ]
    return F.expr(" AND ".join(null_checks + nan_checks))
