"""Helpers for combining boolean expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Requires at least one condition."""
    return reduce(operator.or_, conditions)
