"""Packing of tokenized documents into sequences of equal length with little padding."""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.common import in_parts, read_table, stored
from eventmill.llm.tokens import default_tokenizer, text_encoder

#: Bytes of a token id.
WIDTH = 4
#: The id after each document.
END = b"\0" * WIDTH

PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
        ("task", pa.int64()),
        ("open", pa.bool_()),
    ]
)
PIECE_DDL = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, task long, open boolean"
)


class Packer:
    """At most ``windows`` sequences are open at a time; closed ones leave as rows."""

    def __init__(self, task: int, first_id: int, length: int, windows: int, slack: int):
        self.task, self.next_id, self.length, self.windows, self.slack = task, first_id, length, windows, slack
        self.open: list[tuple[int, int]] = []  # (free tokens, sequence), least free first
        self.held: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        """Place the ids, which begin at token ``start`` of their document."""
        at, n = 0, len(ids) // WIDTH
        while at < n:
            size = min(n - at, self.length)
            free, sequence = self._window(size)
            size = min(size, free)
            part = ids[at * WIDTH : (at + size) * WIDTH]
            self.held[sequence].append((doc_id, start + at, size, doc_tokens, sequence, self.length - free, part, self.task))
            at += size
            if size == free:
                self._close(sequence)
            else:
                insort(self.open, (free - size, sequence))

    def _window(self, size: int) -> tuple[int, int]:
        """The open window with the least room that holds ``size``, or a new one, taken from the list.

        If no window has room and none may be opened, the fullest is emitted. One with more
        than ``slack`` tokens free is first filled with the head of the piece.
        """
        fit = bisect_left(self.open, (size, -1))
        if fit < len(self.open):
            return self.open.pop(fit)
        if len(self.open) == self.windows and size < self.length:
            free, sequence = self.open.pop(0)
            if free > self.slack:
                return free, sequence
            self._close(sequence)
        self.next_id += 1
        self.held[self.next_id] = []
        return self.length, self.next_id

    def _close(self, sequence: int, still_open: bool = False) -> None:
        self.rows += [(*piece, still_open) for piece in self.held.pop(sequence)]

    def leave_open(self) -> None:
        for _, sequence in self.open:
            self._close(sequence, still_open=True)
        self.open.clear()

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(PIECE), PIECE)], schema=PIECE
        )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 1024, windows: int = 64, slack: int = 16, merged_tasks: int = 32
) -> DataFrame:
    """The tokens of ``docs`` (doc_id, text), an id 0 after each document, in sequences of ``length``.

    Each task keeps ``windows`` open sequences and places a piece where it fits best. If it
    fits nowhere, the fullest window is emitted, topped up with the head of the piece where it
    lacks over ``slack`` tokens. What each task leaves open is merged at the end, the
    windows of ``merged_tasks`` tasks at a time, by filling one sequence after the other; so
    only the last sequence of such a group may need notable padding.

    Returns one row for each piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``doc_tokens`` (of the document, with the final 0), ``sequence_id``,
    ``offset`` (in the sequence, without gaps from 0) and ``ids`` (little-endian unsigned
    32-bit integers). A null or empty text gives the final 0 alone. Repeated rows are packed
    as often as they occur, and other columns of ``docs`` are ignored.
    """

    def pack(batches):
        from pyspark import TaskContext

        encoder, task = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        packer = Packer(task, 2 * task << 32, length, windows, slack)
        for batch in in_parts(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                packer.add(doc_id, 0, ids + END, len(ids) // WIDTH + 1)
            yield packer.batch()
        packer.leave_open()
        yield packer.batch()

    def merge(key, table):
        group = key[0].as_py()
        packer = Packer(group, (2 * group + 1) << 32, length, windows=1, slack=0)
        for row in table.select(["doc_id", "start", "ids", "doc_tokens"]).to_batches():
            for piece in zip(*(c.to_pylist() for c in row.columns)):
                packer.add(*piece)
        packer.leave_open()
        return pa.Table.from_batches([packer.batch()])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = stored(rows.mapInArrow(pack, PIECE_DDL), "packed")
    # A group holds at most `merged_tasks` times `windows` sequences, however large the input.
    left = pieces.where("open").groupBy((F.col("task") / merged_tasks).cast("long").alias("group"))
    return pieces.where("not open").union(left.applyInArrow(merge, PIECE_DDL)).drop("task", "open")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    return with_checksums(pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path or default_tokenizer()))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
