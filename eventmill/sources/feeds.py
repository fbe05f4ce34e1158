"""Event feeds as JSON lines: one folder per feed, committed feed by feed.

Writing runs one Spark job: every line is shuffled once on (feed, hash bucket) and
written, partitioned by feed, into a hidden staging folder under the output
root. Each complete feed folder is then renamed to ``<root>/<feed>``; a rename is
atomic on HDFS-like file systems, so a feed folder is either complete (it holds a
``_SUCCESS`` marker) or absent. A feed's rejected rows are moved the same way, just
before it, to ``<root>/_rejected/feed=<feed>``. A stopped export leaves only complete
folders plus hidden staging data that readers skip, and
:func:`eventmill.plans.exports.resume_feeds` writes the rest.

At most ``n_files`` files land in each feed folder: rows go to ``n_files`` hash
buckets per feed, and each bucket is written by a task of its own.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.json_lines import event_json_line
from eventmill.operators.rules import BUILTIN_RULES

DEFAULT_FILES_PER_FEED = 5
SUCCESS_MARKER = "_SUCCESS"
REJECTED_FOLDER = "_rejected"

REJECT_RECORD_SCHEMA = (
    "event string, reason string, track_id bigint, user_id string, event_time string, "
    "createday string, source_value string"
)


class OutputExistsError(FileExistsError):
    """The output folder already exists; exports never overwrite."""


# --------------------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def move_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, which must not exist."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise OutputExistsError(f"{dst} already exists")
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def _mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


# --------------------------------------------------------------------------- lines


def feed_lines(routed: DataFrame, *, on_error: str = "skip") -> DataFrame:
    """``feed, rejected, line, row_hash`` for every routed row.

    Accepted events become JSON lines. A rejected row becomes a JSON record with its
    reason, marked ``rejected``. With ``on_error="blank"`` it also yields an empty line in
    its feed, as line-per-match consumers expect. ``row_hash`` depends on the row itself,
    so equal lines have different ones.
    """
    if on_error not in ("skip", "blank"):
        raise ValueError("on_error must be 'skip' or 'blank'")

    def entry(rejected: bool, line: Column) -> Column:
        return F.struct(F.lit(rejected).alias("rejected"), line.alias("line"))

    accepted = F.col("reason").isNull()
    event = F.when(accepted, entry(False, event_json_line("event", "user_id", "event_ts", "attr_key", "attr_value")))
    if on_error == "blank":
        event = event.otherwise(entry(False, F.lit("")))
    record = F.to_json(
        F.struct("event", "reason", "track_id", "user_id", "event_time", "createday", "source_value")
    )
    entries = F.array(event, F.when(~accepted, entry(True, record)))
    row_hash = F.xxhash64("track_id", "user_id", "event_time", "source_value")
    return (
        routed.select("feed", row_hash.alias("row_hash"), F.explode(entries).alias("_l"))
        .where(F.col("_l").isNotNull())
        .select("feed", "_l.rejected", "_l.line", "row_hash")
    )


def rebalance_lines(lines: DataFrame, feeds: Sequence[str], n_files: int) -> DataFrame:
    """The lines of ``feeds``, shuffled so that each feed sits in ``n_files`` tasks of its own."""
    if n_files < 1:
        raise ValueError("n_files must be at least 1")
    feed_no = F.array_position(F.array(*map(F.lit, feeds)), F.col("feed")) - 1
    task = (feed_no * n_files + F.pmod("row_hash", F.lit(n_files))).cast("int")
    wanted = lines.where(F.col("feed").isin(*feeds))
    return wanted.repartitionById(len(feeds) * n_files, task).drop("row_hash")


# --------------------------------------------------------------------------- writing


def write_feeds(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    *,
    feeds: Sequence[str] | None = None,
    n_files: int = DEFAULT_FILES_PER_FEED,
    exact_files: bool = False,
    must_not_exist: bool = True,
) -> list[str]:
    """Write ``feed, line`` rows as ``<root>/<feed>/`` folders of text files; return the feeds written.

    Every feed in ``feeds`` (default: the built-in rules' feeds) gets a folder, empty
    feeds included. With ``exact_files`` each folder holds exactly ``n_files`` part
    files, padded with empty ones. Rejected rows go to ``<root>/_rejected/feed=<feed>``.
    """
    feeds = list(feeds) if feeds is not None else [r.feed for r in BUILTIN_RULES]
    if must_not_exist and path_exists(spark, root):
        raise OutputExistsError(f"{root} already exists")
    for feed in feeds:
        if path_exists(spark, f"{root}/{feed}"):
            raise OutputExistsError(f"{root}/{feed} already exists")
    run = uuid.uuid4().hex
    staging = f"{root}/_staging-{run}"
    rebalance_lines(lines, feeds, n_files).write.partitionBy("rejected", "feed").text(staging)

    staged = set(_list_names(spark, f"{staging}/rejected=false"))
    staged_rejects = set(_list_names(spark, f"{staging}/rejected=true"))
    _mkdirs(spark, f"{root}/{REJECTED_FOLDER}")
    for feed in feeds:
        rejects = f"{root}/{REJECTED_FOLDER}/feed={feed}"
        # A run that stopped between the two moves has left this feed's rejects complete.
        if f"feed={feed}" in staged_rejects and not path_exists(spark, rejects):
            move_folder(spark, f"{staging}/rejected=true/feed={feed}", rejects)
        src = f"{staging}/rejected=false/feed={feed}"
        if f"feed={feed}" not in staged:
            _mkdirs(spark, src)
        if exact_files:
            parts = [n for n in _list_names(spark, src) if not n.startswith(("_", "."))]
            for i in range(len(parts), n_files):
                _touch(spark, f"{src}/part-{i:05d}-{run}-empty.txt")
        _touch(spark, f"{src}/{SUCCESS_MARKER}")
        move_folder(spark, src, f"{root}/{feed}")
    _delete_own(spark, staging)
    return feeds


def write_whole_feed(
    spark: SparkSession, lines: DataFrame, root: str, feed: str, *, n_files: int = DEFAULT_FILES_PER_FEED
) -> None:
    """Write all ``lines`` (one text column) as the folder of ``feed``, in at most ``n_files`` files.

    For a feed with a line for nearly every row read: the tasks that read the rows also write them.
    """
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    lines.coalesce(n_files).write.text(staging)
    if not path_exists(spark, f"{staging}/{SUCCESS_MARKER}"):
        _touch(spark, f"{staging}/{SUCCESS_MARKER}")
    move_folder(spark, staging, f"{root}/{feed}")


def committed_feeds(spark: SparkSession, root: str) -> list[str]:
    """Feed folders under ``root`` that hold a commit marker."""
    return [
        name
        for name in _list_names(spark, root)
        if not name.startswith(("_", ".")) and path_exists(spark, f"{root}/{name}/{SUCCESS_MARKER}")
    ]


def read_feed_lines(spark: SparkSession, root: str, feeds: Sequence[str] | None = None) -> DataFrame:
    """``feed, line`` for every line of the committed feed folders under ``root``."""
    names = list(feeds) if feeds is not None else committed_feeds(spark, root)
    frames = [
        spark.read.schema("value string").text(f"{root}/{feed}").select(
            F.lit(feed).alias("feed"), F.col("value").alias("line")
        )
        for feed in names
    ]
    if not frames:
        return spark.createDataFrame([], "feed string, line string")
    return reduce(DataFrame.unionByName, frames)


def read_rejects(spark: SparkSession, rejects_dir: str) -> DataFrame:
    """The rejected rows an export set aside, as a typed table."""
    raw = spark.read.schema("value string").text(rejects_dir)
    return raw.select(F.from_json("value", REJECT_RECORD_SCHEMA).alias("r")).select("r.*")


def file_counts(spark: SparkSession, root: str, feeds: Sequence[str]) -> dict[str, int]:
    """Number of visible part files in each feed folder (folder metadata only)."""
    return {
        feed: len([n for n in _list_names(spark, f"{root}/{feed}") if not n.startswith(("_", "."))])
        for feed in feeds
    }
