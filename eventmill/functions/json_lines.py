"""The wire form of a tracked event: one compact JSON object per line.

``{"event": ..., "userId": ..., "timestamp": <integer>, "attrs": {key: value}}``.
Rules without an attribute have no ``attrs`` key; a rule whose attribute value is
NULL writes ``"attrs":{}``. Spark's ``to_json`` drops NULL struct fields but keeps
NULL map values, so the attribute map is emptied rather than given a NULL value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTRS_TYPE = "map<string,string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_attrs(attr_key: Column | str, attr_value: Column | str) -> Column:
    """``{key: value}``, an empty map when the value is NULL, NULL when the rule has no attribute."""
    attr_key, attr_value = _col(attr_key), _col(attr_value)
    empty = F.create_map().cast(ATTRS_TYPE)
    return (
        F.when(attr_key.isNull(), F.lit(None).cast(ATTRS_TYPE))
        .when(attr_value.isNull(), empty)
        .otherwise(F.create_map(attr_key, attr_value))
    )


def event_json_line(
    event: Column | str,
    user_id: Column | str,
    timestamp: Column | str,
    attr_key: Column | str,
    attr_value: Column | str,
) -> Column:
    """One JSON line with keys in the order event, userId, timestamp, attrs."""
    record = F.struct(
        _col(event).alias("event"),
        _col(user_id).alias("userId"),
        _col(timestamp).alias("timestamp"),
        event_attrs(attr_key, attr_value).alias("attrs"),
    )
    return F.to_json(record, {"ignoreNullFields": "true"})
