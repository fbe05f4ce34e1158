"""Sources and sinks: the raw log and side tables in, JSON-lines event feeds out."""

from eventmill.sources.tables import (
    RULE_COLUMNS,
    TRACK_LOG_SCHEMA,
    MissingColumnsError,
    conform_track_log,
    read_table,
    read_track_log,
    read_track_log_dir,
    read_track_log_table,
    table_path,
)

__all__ = [
    "RULE_COLUMNS",
    "TRACK_LOG_SCHEMA",
    "MissingColumnsError",
    "conform_track_log",
    "read_table",
    "read_track_log",
    "read_track_log_dir",
    "read_track_log_table",
    "table_path",
]
