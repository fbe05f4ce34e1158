"""Search for personal data in texts: known formats, and identifiers that stand where known ones do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.common import count_of_kind, joined_spans, read_table, stored

#: The formats. Possessive quantifiers and the tests of the character before a match change
#: no match; they keep the search linear on long runs of digits or letters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a format to occur.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = tuple(PATTERNS)
#: A word with a digit or an @ may be an identifier.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: Digit groups that directly follow a word which ends like a number, up to a number's 19 digits.
FOLLOWING = r"""(?=((?:(?<=[0-9)/-])\x20{1,3}[0-9(][0-9()./-]{0,23}+(?=[,;:!?"'\]>}]{0,3}(?:\s|$))){0,18}+))"""
#: The longest start of a word and its digit groups that has at most 19 digits and cuts no group.
WHOLE_NUMBER = r"""^(?:[^0-9]*+[0-9]){1,19}\)?(?=[.,;:!?"'\]>}]{0,3}(?:\s|$))"""
#: Kinds whose digits may stand in groups.
GROUPED = ("card", "phone")
#: The two words before a place, and how far back they are looked for.
CONTEXT, CONTEXT_CHARS = r"(\S+\s+\S+)\s*$", 80


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: from the right, every second digit counts double."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


VALID = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")),
    "card": lambda match: F.length(_digits(match)).between(13, 19) & passes_luhn(_digits(match)),
    "phone": lambda match: F.length(_digits(match)).between(9, 15),
}


def _sums(numbers: Column) -> Column:
    """The ``total`` of an array, and for each number the sum of those before it (``sums``)."""
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums"))
    return F.aggregate(
        numbers,
        start,
        lambda done, n: F.struct((done["total"] + n).alias("total"), F.array_append(done["sums"], done["total"]).alias("sums")),
    )


def with_running_sums(df: DataFrame, numbers: str, sums: str, block: int = 256) -> DataFrame:
    """Adds array ``sums``: for each of the ``numbers`` the sum of those before it.

    Appending copies the array so far. So short blocks are summed first, and then their totals.
    """
    size = F.size(numbers)
    starts = F.when(size > 0, F.sequence(F.lit(1), size, F.lit(block))).otherwise(F.array().cast("array<int>"))
    df = df.withColumn("blocks", F.transform(starts, lambda at: _sums(F.slice(numbers, at, F.lit(block)))))
    before = _sums(F.transform("blocks", lambda b: b["total"]))["sums"]
    shifted = F.zip_with("blocks", before, lambda b, start: F.transform(b["sums"], lambda total: total + start))
    return df.withColumn(sums, F.flatten(shifted)).drop("blocks")


def _matches(df: DataFrame, name: str, pattern: str, needs: str) -> DataFrame:
    """Adds array ``name`` of (text, before, start, end) for the matches of ``pattern`` in column text.

    ``before`` is the end of the text before the match, other matches included. Offsets are
    summed from the lengths of the matches and of what lies between them.
    """
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    if needs:
        found = F.when(F.contains("text", F.lit(needs)), found)
    df = df.withColumn(name, F.coalesce(found, F.array().cast("array<string>")))
    gaps = F.when(F.size(name) > 0, F.split("text", pattern, -1)).otherwise(F.array().cast("array<string>"))
    df = df.withColumn("gaps", gaps)
    lengths = F.zip_with(name, F.slice("gaps", F.lit(1), F.size(name)), lambda m, gap: F.length(m) + F.length(gap))
    df = with_running_sums(df.withColumn("lengths", lengths), "lengths", "steps")
    # A match with the gap before it has two characters or more, so this many of them fill ``before``.
    most = CONTEXT_CHARS // 2
    pieces = F.zip_with(name, F.slice("gaps", F.lit(1), F.size(name)), lambda m, gap: F.right(F.concat(gap, m), F.lit(CONTEXT_CHARS)))
    df = df.withColumn("pieces", pieces)

    def earlier(i: Column) -> Column:
        return F.array_join(F.slice("pieces", F.greatest(i - most, F.lit(0)) + 1, F.least(i, F.lit(most))), "")

    spans = F.transform(
        name,
        lambda m, i: F.struct(
            m.alias("text"),
            F.right(F.concat(earlier(i), F.right(F.get("gaps", i), F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS)).alias("before"),
            (F.get("steps", i) + F.length(F.get("gaps", i))).alias("start"),
            (F.get("steps", i) + F.length(F.get("gaps", i)) + F.length(m)).alias("end"),
        ),
    )
    return df.withColumn(name, spans).drop("gaps", "lengths", "steps", "pieces")


def _context(before: Column) -> Column:
    """The two words before a match, in lower case and with 0 for each digit."""
    return F.regexp_replace(F.lower(F.regexp_extract(before, CONTEXT, 1)), "[0-9]", "0")


def scan(docs: DataFrame) -> DataFrame:
    """Each text's spans of the known formats, and its other words that look like identifiers.

    Returns ``doc_id``, ``text_hash``, ``base`` and ``others``: arrays of (no, kind, start,
    end, context, word); ``no`` numbers the kinds. The others have neither it nor a kind, but
    ``number_end``: where the word ends together with the digit groups that directly follow it.
    """
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        df = _matches(df, kind, pattern, NEEDS[kind])
    df = _matches(df, "others", CANDIDATE, "")
    following = F.regexp_extract_all(F.col("text"), F.lit(CANDIDATE + FOLLOWING), F.lit(1))
    df = df.withColumn("others", F.zip_with("others", following, lambda o, groups: o.withField("following", groups)))

    def number_end(other: Column) -> Column:
        next_seed = F.array_min(F.transform(F.filter("base", lambda b: b["start"] >= other["end"]), lambda b: b["start"]))
        groups = F.when(next_seed.isNull(), other["following"]).otherwise(F.left(other["following"], next_seed - other["end"]))
        whole = F.regexp_extract(F.concat(other["text"], groups), WHOLE_NUMBER, 0)
        return F.when(other["following"] == "", other["end"]).otherwise(F.greatest(other["end"], other["start"] + F.length(whole)))

    def spans(column: str, no: int | None, kind: str | None, *more) -> Column:
        return F.transform(
            column,
            lambda m: F.struct(
                F.lit(no).cast("int").alias("no"),
                F.lit(kind).cast("string").alias("kind"),
                m["start"].alias("start"),
                m["end"].alias("end"),
                _context(m["before"]).alias("context"),
                F.lower(m["text"]).alias("word"),
                *(field(m).alias(field.__name__) for field in more),
            ),
        )

    def valid(kind: str) -> Column:
        return F.filter(kind, lambda m: VALID[kind](m["text"]))

    df = df.withColumns({kind: valid(kind) for kind in KINDS})
    df = df.withColumn("base", F.concat(*(spans(k, no, k) for no, k in enumerate(KINDS))))
    free = F.filter("others", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    df = df.withColumn("others", free)
    return df.select("doc_id", F.xxhash64("text").alias("text_hash"), "base", spans("others", None, None, number_end).alias("others"))


def score_patterns(
    edges: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 5
) -> DataFrame:
    """Contexts that announce one kind of identifier, learned from where known ones stand.

    ``edges`` has one row for each (context, word) and kind, null for words of no known kind.
    A context's confidence in a kind is the share of its distinct words that are of the kind,
    counting words found so far by their own score and two imagined failures. A word's score is
    that of its best context. Each round, words scored by confident contexts strengthen the
    contexts they share with others. Returns ``context``, ``kind`` and ``score`` of the
    contexts with at least ``support`` such words and the given confidence.
    """
    words = edges.groupBy("context").agg(F.count_distinct("word").alias("words"))
    known = edges.where("kind is not null").select("context", "kind", "word", F.lit(1.0).alias("score"))
    found = known
    for turn in range(rounds):
        by_kind = found.groupBy("context", "kind").agg(F.sum("score").alias("good"))
        patterns = by_kind.where(F.col("good") >= support).join(words, "context")
        patterns = patterns.withColumn("score", F.col("good") / (F.col("words") + 2)).where(F.col("score") >= confidence)
        patterns = stored(patterns.select("context", "kind", "score"), "patterns")
        if turn == rounds - 1 or patterns.isEmpty():
            break
        unknown = edges.where("kind is null").select("context", "word")
        scored = unknown.join(patterns, "context").groupBy("word", "kind").agg(F.max("score").alias("score"))
        found = known.union(unknown.join(scored, "word").select("context", "kind", "word", "score"))
    # A context that announces two kinds stands for the likelier one.
    best = F.max(F.struct("score", "kind"))
    return patterns.groupBy("context").agg(best.alias("best")).select("context", "best.kind", "best.score")


def find_personal_data(docs: DataFrame, **scoring) -> DataFrame:
    """The e-mail addresses, IP addresses, card and phone numbers in each text of ``docs``.

    Matches of the known formats are the seeds. The two words before a seed form a pattern;
    patterns that mostly precede one kind (see :func:`score_patterns`) mark further words in
    the same position as that kind, such as numbers in a format of their own. Those words have a
    digit or an @ and overlap no seed. A card or phone number found so includes the digit groups
    that directly follow.

    Returns one row for each row of ``docs`` (doc_id, text): ``doc_id``, ``base`` (spans of
    the formats) and ``spans`` (all), arrays of (no, kind, start, end, ...) by kind and
    start, in code points. A null text counts as empty. Other columns are ignored.
    """
    found = stored(scan(docs), "personal-data")
    words = (F.transform(c, lambda s: F.struct(s["context"], s["kind"], s["word"])) for c in ("base", "others"))
    seen = found.select(F.explode(F.concat(*words)).alias("s")).select("s.context", "s.kind", "s.word")
    edges = stored(seen.where("context != ''").distinct(), "contexts")
    patterns = score_patterns(edges, **scoring)
    others = found.select("doc_id", "text_hash", F.explode("others").alias("s"))
    added = others.join(patterns, F.col("s.context") == patterns["context"]).select(
        "doc_id",
        "text_hash",
        F.struct(
            (F.array_position(F.array(*map(F.lit, KINDS)), patterns["kind"]) - 1).cast("int").alias("no"),
            patterns["kind"].alias("kind"),
            F.col("s.start").alias("start"),
            F.when(patterns["kind"].isin(*GROUPED), F.col("s.number_end")).otherwise(F.col("s.end")).alias("end"),
            F.col("s.context").alias("context"),
            F.col("s.word").alias("word"),
        ).alias("span"),
    )
    # Rows that repeat a document find the same spans, which the set holds once.
    added = added.groupBy(F.col("doc_id").alias("owner"), F.col("text_hash").alias("owner_hash"))
    added = added.agg(F.collect_set("span").alias("added"))
    # A group of a longer number is no number of its own.
    whole = F.filter("added", lambda s: ~F.exists("added", lambda a: (a["start"] < s["start"]) & (s["end"] <= a["end"])))
    added = added.withColumn("added", whole)
    same = F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("text_hash") == F.col("owner_hash"))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array())))
    return found.join(added, same, "left").select("doc_id", "base", spans.alias("spans"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the known formats, and all spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    counts = [count_of_kind("base", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )
