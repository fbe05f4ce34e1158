"""Groups of spelling variants: words one edit apart, found through grams of variable length."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.llm.common import in_parts, stored
from eventmill.operators.graph import roots

#: Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8, A-Z in lower case.
RUN = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
#: Words need this many letters and occurrences.
LETTERS, OCCURRENCES = 5, 3
#: The length of the shortest grams, and of the longest that the dictionary holds.
SHORTEST, LONGEST = 3, 6
#: The most grams in the dictionary. A gram is in it if it occurs often enough to keep to that.
DICTIONARY, FREQUENT = 200_000, 30


def count_words(docs: DataFrame) -> DataFrame:
    """The words of all texts that are long and frequent enough to have variants: ``word``, ``n``."""

    def count(batches):
        words = Counter()

        def counted():
            rows = [w.decode() for w in words], list(words.values())
            return pa.RecordBatch.from_arrays([pa.array(rows[0], pa.string()), pa.array(rows[1], pa.int64())], ["word", "n"])

        for batch in in_parts(batches):
            for text in batch.column("text").to_pylist():
                words.update(RUN.findall((text or "").encode().lower()))
            if len(words) > 300_000:
                yield counted()
                words.clear()
        yield counted()

    words = docs.select("text").mapInArrow(count, "word string, n long")
    words = words.where(F.length("word") >= LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= OCCURRENCES)


def frequent_grams(words: DataFrame) -> set[str]:
    """The grams that occur too often in ``words`` to find a word by: the dictionary.

    Grams that occur at least t times are at most a t-th of all, so t bounds the dictionary.
    """

    def count(batches):
        grams = Counter()
        for batch in batches:
            for word in batch.column("word").to_pylist():
                for size in range(SHORTEST, LONGEST + 1):
                    grams.update(word[i : i + size] for i in range(len(word) - size + 1))
        yield pa.RecordBatch.from_pydict({"gram": pa.array(list(grams), pa.string()), "n": pa.array(list(grams.values()), pa.int64())})

    letters = words.agg(F.coalesce(F.sum(F.length("word")), F.lit(0))).first()[0]
    least = max(FREQUENT, math.ceil(letters * (LONGEST - SHORTEST + 1) / DICTIONARY))
    counts = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row.gram for row in counts.where(F.col("n") >= least).select("gram").toLocalIterator()}


def decompose(part: str, frequent: set[str]) -> list[tuple[int, str]]:
    """``part`` cut from its start into grams, each with its place: the shortest that aren't frequent.

    Where a gram ends depends on its own letters alone. A rest that is too short for a gram belongs
    to the one before.
    """
    grams, start = [], 0
    while start < len(part):
        end = start + SHORTEST
        while end < len(part) and part[start:end] in frequent:
            end += 1
        if len(part) - end < SHORTEST:
            end = len(part)
        grams.append((start, part[start:end]))
        start = end
    return grams


def surviving_grams(word: str, length: int, frequent: set[str]) -> list[str]:
    """What finds ``word`` if an edit made it of a word with ``length`` letters: a text for each part that it may affect.

    The other word is cut into three parts. One edit affects the grams of one part at most; all
    others are still there, those before it at the same distance from the start, those after it at
    the same distance from the end. Of these grams the two that are least frequent are named.
    """
    cuts, found = [0, (length + 1) // 3, length - (length + 1) // 3, length], []
    for part, (start, end) in enumerate(zip(cuts, cuts[1:])):
        sides = (word[:start], word[len(word) - length + end :])
        grams = [(g in frequent, -len(g), side, at, g) for side, text in enumerate(sides) for at, g in decompose(text, frequent)]
        found.append(" ".join(f"{side}{at}{g}" for *_, side, at, g in sorted(grams)[:2]) + f" {part} {length}")
    return found


def _postings(words: DataFrame, frequent: set[str]) -> DataFrame:
    """The lists that each word is in: ``word``, ``n``, ``own`` (whether it looks for others there), ``grams``.

    A word looks for near words of its own length and of one letter more. So every word is also
    in the lists for words that are a letter shorter.
    """

    def post(batches):
        for batch in batches:
            rows = [
                (word, n, length == len(word), grams)
                for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist())
                for length in range(max(LETTERS, len(word) - 1), len(word) + 1)
                for grams in surviving_grams(word, length, frequent)
            ]
            kinds = (pa.string(), pa.int64(), pa.bool_(), pa.string())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "own", "grams"])

    return words.mapInArrow(post, "word string, n long, own boolean, grams string")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter.

    Columns ``word``, ``n``, ``near``, ``near_n``; each pair once, the shorter word first.
    """
    # A few thousand words for each task at a time, whatever the size of the stored files.
    words = words.repartition(max(1, math.ceil(words.count() / 20_000)))
    postings = stored(_postings(words, frequent_grams(words)), "postings")
    one = postings.where("own").select("grams", "word", "n")
    other = postings.select("grams", F.col("word").alias("near"), F.col("n").alias("near_n"))
    later = (F.length("near") > F.length("word")) | ((F.length("near") == F.length("word")) & (F.col("near") > F.col("word")))
    found = one.join(other, "grams").where(later & (F.levenshtein("word", "near", 1) == 1))
    return found.select("word", "n", "near", "near_n").distinct()


def group_spellings(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of all texts of ``docs`` (text).

    Words are the longest runs of letters A-Z, a-z and U+00C0 to U+00FF, A-Z in lower case, with
    at least 5 letters and 3 occurrences. Two are near if one inserted, deleted or replaced letter
    makes one the other. A word's form is the most frequent near word (of several the smallest) if
    that is at least twice as frequent.

    Returns one row for each word: ``word``, ``form`` (null if it has none), ``root`` (where forms of
    forms lead, the word itself if it has none), ``n``, ``n_near`` (how many near words it has) and
    ``form_n`` (how often the form occurs). Null texts have no words, repeated rows count each time,
    and no texts give no rows. Other columns are ignored.
    """
    words = stored(count_words(docs), "words")
    near = stored(near_words(words), "near-words")
    both = near.union(near.select("near", "near_n", "word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    best = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.rank") >= 2 * F.col("n")
    forms = stored(
        best.select("word", "n_near", F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")),
        "forms",
    )
    last = roots(forms.select(F.col("word").alias("node"), F.col("form").alias("parent")))
    last = last.select(F.col("node").alias("word"), "root")
    return (
        words.join(forms, "word", "left")
        .join(last, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
