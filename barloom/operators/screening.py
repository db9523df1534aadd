"""Row-level validation that splits a DataFrame into accepted and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationResult(NamedTuple):
    """Each input row is either accepted or rejected. Rejected rows have a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(
    df: DataFrame, rejection_rules: Mapping[str, Column]
) -> ValidationResult:
    """Split rows by named rejection rules, using the first matching rule as the ``reason``.

    Rule conditions must never evaluate to null.
    """
    is_invalid = reduce(or_, rejection_rules.values())
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in rejection_rules.items())
    )
    return ValidationResult(
        df.filter(~is_invalid), df.filter(is_invalid).withColumn("reason", reason)
    )
