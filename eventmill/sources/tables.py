"""Reading the raw tracking log and its side tables.

The log's schema is fixed but external: ten text columns that the rules read, plus
a client event id (``track_id``) and the SDK name (``lib``). Reading binds columns
by name against that declared schema, fails before any job runs when a rule column
is missing, and never trims, recodes or coerces values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten columns the event rules read, in the log's order.
RULE_COLUMNS = (
    "user_id",
    "event_time",
    "event",
    "title",
    "url",
    "element_id",
    "element_type",
    "element_content",
    "element_target_url",
    "createday",
)

TRACK_LOG_SCHEMA = T.StructType(
    [T.StructField("track_id", T.LongType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in RULE_COLUMNS]
    + [T.StructField("lib", T.StringType(), True)]
)


class MissingColumnsError(ValueError):
    """The tracking log lacks columns the event rules need."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def check_rule_columns(df: DataFrame, required: tuple[str, ...] = RULE_COLUMNS) -> None:
    """Raise :class:`MissingColumnsError` naming every required column ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"tracking log lacks required columns: {', '.join(missing)}")


def conform_track_log(df: DataFrame) -> DataFrame:
    """Bind a raw log frame to the declared schema.

    Required columns are checked first; ``track_id`` and ``lib`` are optional and read
    as NULL when absent. Rule columns are cast to text, which leaves text unchanged and
    renders a date-typed ``createday`` (as partition discovery gives) as ``yyyy-MM-dd``.
    """
    check_rule_columns(df)
    present = set(df.columns)
    cols = []
    for field in TRACK_LOG_SCHEMA.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_track_log(spark: SparkSession, path: str) -> DataFrame:
    """Read tracking-log files at ``path`` (Parquet) against the declared schema.

    The file schema is read from the footers first, so a log without a rule column
    fails here, before any row is produced.
    """
    return conform_track_log(spark.read.parquet(path))


def read_track_log_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read the tracking log from a catalog table, as a warehouse deployment does."""
    return conform_track_log(spark.table(table_name))


def read_track_log_dir(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the ``track_log`` table stored under ``base_dir``."""
    return read_track_log(spark, table_path(base_dir, "track_log"))
