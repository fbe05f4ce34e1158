"""Stored tables that are kept in parts, any of which can be replaced in a single step.

A part holds the rows that share a value of one column, such as an event or an arrival day. Each
write puts new rows into a folder of its own and then commits a new version of the table: a small file
that names every part's folder. The commit is one rename, so a stopped write leaves the table as it
was, and readers see the old parts or all of the new ones. Parts that aren't replaced keep their files.

Replaced files stay, since a reader may still use them. :func:`unused_folders` names them for a clean-up
once no reader does; where rows had to be erased, that clean-up completes it. Only one writer may
change a table at a time: of two, the later fails without changing anything.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.sources.feeds import _fs, _list_names, move_folder

VERSIONS = "_versions"
_KEY = "part"


def _current(spark: SparkSession, table: str) -> dict[str, Any]:
    """The newest version: its number, and for each part its folder and note."""
    names = sorted(n for n in _list_names(spark, f"{table}/{VERSIONS}") if n.endswith(".json"))
    if not names:
        return {"version": 0, "schema": None, "parts": {}}
    return json.loads(spark.read.text(f"{table}/{VERSIONS}/{names[-1]}", wholetext=True).first()[0])


def part_notes(spark: SparkSession, table: str) -> dict[str, Any]:
    """The parts of a table, each with what was noted when it was written."""
    return {part: entry["note"] for part, entry in _current(spark, table)["parts"].items()}


def read_parts(spark: SparkSession, table: str, *parts: str) -> DataFrame:
    """The rows of the named parts, or of all."""
    current = _current(spark, table)
    if current["schema"] is None:
        raise FileNotFoundError(f"{table} holds no table yet")
    chosen = [entry for part, entry in current["parts"].items() if not parts or part in parts]
    folders = [f"{table}/{entry['folder']}" for entry in chosen if entry["folder"]]
    if not folders:
        return spark.createDataFrame([], current["schema"])
    return spark.read.schema(current["schema"]).parquet(*folders)


def replace_parts(spark: SparkSession, table: str, rows: DataFrame, column: str, notes: Mapping[str, Any]) -> None:
    """Replace the parts named in ``notes`` by those of ``rows``, all in one step.

    A row belongs to the part that ``column`` (text, not null) names. A part without rows becomes
    empty. Rows of other parts are an error, found before anything changes. ``rows`` may read the
    table itself.
    """
    before, run = _current(spark, table), uuid.uuid4().hex
    # Few files for each part, and several tasks for a large one.
    keyed = rows.withColumn(_KEY, F.hex(F.encode(column, "utf-8"))).hint("rebalance", _KEY)
    keyed.write.partitionBy(_KEY).parquet(f"{table}/rows-{run}")
    written = {n.removeprefix(f"{_KEY}=") for n in _list_names(spark, f"{table}/rows-{run}") if n.startswith(f"{_KEY}=")}
    codes = {part: part.encode().hex().upper() for part in notes}
    if not written <= set(codes.values()):
        raise ValueError(f"rows of parts that weren't to be replaced: {len(written - set(codes.values()))}")
    parts = dict(before["parts"])
    for part, note in notes.items():
        folder = f"rows-{run}/{_KEY}={codes[part]}" if codes[part] in written else None
        parts[part] = {"folder": folder, "note": note}
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    _commit(spark, table, {"version": before["version"] + 1, "schema": schema, "parts": parts}, run)


def _commit(spark: SparkSession, table: str, version: dict[str, Any], run: str) -> None:
    draft = f"{table}/{VERSIONS}/_draft-{run}"
    fs, path = _fs(spark, draft)
    stream = fs.create(path, False)
    stream.write(bytearray(json.dumps(version).encode()))
    stream.close()
    move_folder(spark, draft, f"{table}/{VERSIONS}/{version['version']:09d}.json")


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders of rows that the table's newest version doesn't use."""
    used = {entry["folder"] for entry in _current(spark, table)["parts"].values()}
    runs = [n for n in _list_names(spark, table) if n.startswith("rows-")]
    folders = [f"{run}/{n}" for run in runs for n in _list_names(spark, f"{table}/{run}") if n.startswith(f"{_KEY}=")]
    return [f"{table}/{folder}" for folder in folders if folder not in used]
