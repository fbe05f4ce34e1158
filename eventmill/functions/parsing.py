"""Strict text parsing used by the event rules.

All helpers return plain Spark ``Column`` expressions built from built-in functions,
so they stay inside whole-stage code generation and never reach a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed 64-bit integer written as an optional sign and ASCII digits, nothing else.
# \A and \z anchor the whole text: Java's ``$`` would also accept a final newline.
STRICT_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

NULL_SOURCE = "null_source"
MISSING_TOKEN = "missing_token"
BAD_TIMESTAMP = "bad_timestamp"

# Order in which a row's failures are reported: the token is cut before the time is read.
REJECT_REASONS = (NULL_SOURCE, MISSING_TOKEN, BAD_TIMESTAMP)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text: Column | str) -> Column:
    """Read text as a signed 64-bit integer, or NULL.

    Accepts exactly an optional ``+``/``-`` followed by ASCII digits (leading zeros
    allowed) whose value fits in a long. Whitespace anywhere, decimals, exponents,
    underscores, hex, full-width digits, the empty text and NULL all give NULL.
    ``try_cast`` alone would trim whitespace, so the pattern guards it.
    """
    text = _col(text)
    return F.when(text.rlike(STRICT_INTEGER_PATTERN), text.try_cast("long"))


def _after_first(text: Column, marker: str) -> tuple[Column, Column]:
    """Position of the first marker (0 when absent) and the text that follows it."""
    pos = F.locate(marker, text)
    after = F.substring(text, pos + F.lit(len(marker)), F.lit(2147483647))
    return pos, after


def link_token(text: Column | str, marker: str) -> Column:
    """The text after the first ``marker`` up to the next ``marker`` or the end.

    Markers are literal and case-sensitive and may match inside longer names, so
    ``?uid=7&id=42`` gives ``7&`` for ``id=``; nothing is URL-decoded. The token is
    NULL when the source is NULL, lacks the marker, or nothing is left after the
    first marker once all further markers are removed (``?id=`` and ``?id=id=``);
    ``?id=id=5`` gives the empty token.
    """
    text = _col(text)
    pos, after = _after_first(text, marker)
    remainder = F.replace(after, F.lit(marker), F.lit(""))
    return F.when((pos > 0) & (remainder != F.lit("")), F.substring_index(after, marker, 1))


def link_token_status(text: Column | str, marker: str) -> Column:
    """Why :func:`link_token` gives no token: ``null_source``, ``missing_token`` or NULL when it gives one."""
    text = _col(text)
    pos, after = _after_first(text, marker)
    remainder = F.replace(after, F.lit(marker), F.lit(""))
    return (
        F.when(text.isNull(), F.lit(NULL_SOURCE))
        .when((pos == 0) | (remainder == F.lit("")), F.lit(MISSING_TOKEN))
    )


def leading_digits_id(text: Column | str) -> Column:
    """The run of ASCII digits at the start of the text as a bigint.

    NULL when the text is NULL, does not start with a digit, or the run does not fit
    in a long. ``10000041&from=share`` gives 10000041.
    """
    text = _col(text)
    digits = F.regexp_extract(text, r"^[0-9]+", 0)
    return F.when(digits != F.lit(""), digits.try_cast("long"))
