"""Row filters shared by the event rules.

Every rule keeps only identified users (a user id longer than ten characters,
counted in Unicode characters with nothing trimmed) and arrival days from
2020-01-01 on, compared as text. Both are plain comparisons, so the day bound
reaches the Parquet scan (and partition pruning when ``createday`` is a partition
column); the length test runs right after the scan in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MIN_USER_ID_LENGTH = 10
DEFAULT_SINCE_DAY = "2020-01-01"


def valid_user(min_length: int = DEFAULT_MIN_USER_ID_LENGTH) -> Column:
    """``user_id`` has more than ``min_length`` characters; NULL fails."""
    return F.length(F.col("user_id")) > F.lit(min_length)


def since_day(day: str = DEFAULT_SINCE_DAY) -> Column:
    """``createday`` is at least ``day``; text columns compare as text, NULL fails.

    The column is compared bare, never cast, so a day partition column is pruned.
    """
    return F.col("createday") >= F.lit(day)


def shared_filter(
    min_user_length: int = DEFAULT_MIN_USER_ID_LENGTH, day: str = DEFAULT_SINCE_DAY
) -> Column:
    """The filter every rule applies before its own predicate."""
    return valid_user(min_user_length) & since_day(day)


def field_match(equals: dict[str, str] | tuple[tuple[str, str], ...]) -> Column:
    """AND of exact, case-sensitive equalities; NULL never matches."""
    items = equals.items() if isinstance(equals, dict) else equals
    cond = F.lit(True)
    for column, value in items:
        cond = cond & (F.col(column) == F.lit(value))
    return cond


def content_pattern(pattern: str, column: str = "element_content") -> Column:
    """``column`` matches the Java regular expression ``pattern`` (NULL never matches)."""
    return F.col(column).rlike(pattern)
