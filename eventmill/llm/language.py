"""Language identification: multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import pickle
from collections.abc import Collection
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.common import free_name, in_parts, read_table

#: Hash buckets for the n-grams of one to three characters.
FEATURES = 1 << 16
#: The label of texts without a language.
UNDETERMINED = "und"
#: Texts whose most likely language is less likely than this are in none: mixed up, or no prose.
LEAST_SCORE = 0.5


def ngram_counts(text: str) -> np.ndarray:
    """How often the n-grams of each hash bucket occur in the whole text, without regard to case."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    for at in range(0, len(text), 1 << 20):  # parts of a huge text, overlapping by two characters
        chars = np.frombuffer(text[at : at + (1 << 20) + 2].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        grams = chars * np.uint32(0x9E3779B1)
        own = len(chars) if at + (1 << 20) + 2 >= len(text) else 1 << 20
        counts += np.bincount(grams[:own] >> np.uint32(16), minlength=FEATURES)
        for _ in range(2):
            if len(grams) < 2:
                break
            grams = (grams[:-1] ^ (chars[-len(grams) + 1 :] + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)
            counts += np.bincount(grams[:own] >> np.uint32(16), minlength=FEATURES)
        if at + (1 << 20) + 2 >= len(text):
            break
    return counts


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Weights for n-gram buckets and languages, and the temperature of the scores.

    Only pairs of a bucket and a language that occur together in training have a weight, so
    memory follows the n-grams seen. Those of bucket ``b`` are at ``starts[b]`` to
    ``starts[b + 1]`` of ``weights``, and ``kinds`` holds the number of each one's language.
    """

    languages: list[str]
    idf: np.ndarray
    starts: np.ndarray = field(default=None)
    kinds: np.ndarray = field(default=None)
    weights: np.ndarray = field(default=None)
    bias: np.ndarray = field(default=None)
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's buckets and their TF-IDF values, scaled to length 1."""
        counts = ngram_counts(text)
        at = np.flatnonzero(counts)
        values = (1 + np.log(counts[at])) * self.idf[at]
        return at, values / max(np.linalg.norm(values), 1e-12)

    def _pairs(self, at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the weights of the buckets ``at`` are, and the value that each is multiplied by."""
        first, sizes = self.starts[at], self.starts[at + 1] - self.starts[at]
        places = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
        return places, np.repeat(values, sizes)

    def logits(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        places, x = self._pairs(at, values)
        return np.bincount(self.kinds[places], x * self.weights[places], len(self.languages)) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        p = softmax(self.logits(*self.features(text)) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes=2, alpha=2.0, beta=1.0, l1=0.02, l2=0.002):
        """Follow-the-regularised-leader with per-coordinate rates and an elastic-net penalty.

        Every fifth row is left out and sets the temperature, but no language's only row.
        """
        kinds = len(self.languages)
        seen = [np.unique(np.concatenate([rows[i][0] for i in own]).astype(np.int64)) * kinds + labels[own[0]] for own in _by_label(labels)]
        pairs = np.sort(np.concatenate(seen))
        self.starts = np.searchsorted(pairs, np.arange(FEATURES + 1) * kinds)
        self.kinds = (pairs % kinds).astype(np.int32)
        z, n = np.zeros(len(pairs)), np.zeros(len(pairs))
        bias_z, bias_n = np.zeros(kinds), np.zeros(kinds)

        def weights(z, n):
            return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

        def step(z, n, w, gradient):
            more = n + gradient**2
            return z + gradient - (np.sqrt(more) - np.sqrt(n)) / alpha * w, more

        order = np.random.default_rng(3).permutation(len(rows))
        held = order % 5 == 0
        held[np.unique(labels[order], return_index=True)[1]] = False
        for row in np.tile(order[~held], passes):
            places, x = self._pairs(*rows[row])
            own = self.kinds[places]
            w, bias = weights(z[places], n[places]), weights(bias_z, bias_n)
            error = softmax(np.bincount(own, x * w, kinds) + bias)
            error[labels[row]] -= 1
            z[places], n[places] = step(z[places], n[places], w, x * error[own])
            bias_z, bias_n = step(bias_z, bias_n, bias, error)
        self.weights, self.bias = weights(z, n).astype(np.float32), weights(bias_z, bias_n)
        self._calibrate([(self.logits(*rows[i]), labels[i]) for i in order[held]])
        return self

    def _calibrate(self, held: list[tuple[np.ndarray, int]]) -> None:
        """The temperature with the least log loss on rows that training hasn't seen."""
        if held:
            grid = np.geomspace(0.05, 20, 120)
            loss = [-sum(np.log(max(softmax(x / t)[label], 1e-12)) for x, label in held) for t in grid]
            self.temperature = float(grid[int(np.argmin(loss))])


def _by_label(labels: np.ndarray) -> list[np.ndarray]:
    """The row numbers of each label that occurs."""
    order = np.argsort(labels, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds for each document, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all ``texts`` each n-gram bucket occurs, and the number of texts."""

    def count(batches):
        total, rows = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in in_parts(batches):
            for text in batch.column("text").to_pylist():
                total += ngram_counts(text) > 0
                rows += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"feature": np.append(at, -1).astype(np.int32), "n": np.append(total[at], rows)})

    # At most one row for each bucket reaches the driver.
    found = texts.select("text").mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(FEATURES + 1, dtype=np.int64)
    frequencies[found["feature"]] = found["n"]
    return frequencies[:-1], int(frequencies[-1])


def train_language_model(labelled: DataFrame, sample: int = 4_000, least: int = 10) -> LanguageModel:
    """A model of the languages in ``labelled`` (doc_id, text, lang).

    The inverse document frequencies come from all rows. The weights are fitted on about
    ``sample`` documents, as many of each language, or on more if that is under ``least`` of
    each. The ids alone choose them, and at least one of every language is among them.
    """
    labelled = labelled.where("text is not null and lang is not null")
    place = F.xxhash64(F.col("doc_id")) / 2.0**64 + 0.5
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("count"), F.min(place).alias("first")).toPandas()
    frequencies, rows = document_frequencies(labelled)
    model = LanguageModel(sorted(sizes["lang"]), np.log((1 + rows) / (1 + frequencies)) + 1)
    if not model.languages:
        return model
    rate = max(0.95 * sample / len(sizes), least) / sizes["count"]
    # One row for each language. From an Arrow table Spark reads them without Python workers.
    rates = pa.table({"lang": pa.array(sizes["lang"], pa.string()), "rate": np.maximum(rate, sizes["first"])})
    chosen = labelled.select("text", "lang", place.alias("place")).join(
        F.broadcast(labelled.sparkSession.createDataFrame(rates)), "lang"
    )

    languages = {lang: i for i, lang in enumerate(model.languages)}

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place", kind="stable")
        found = map(model.features, pdf["text"])
        rows = [(at.astype(np.int32), values.astype(np.float32)) for at, values in found]
        fitted = model.fit(rows, pdf["lang"].map(languages).to_numpy())
        return pd.DataFrame({"model": [pickle.dumps((fitted.starts, fitted.kinds, fitted.weights, fitted.bias, fitted.temperature))]})

    # The sample is one group, so an executor fits the weights. Only they come to the driver.
    fitted = chosen.where("place <= rate").select("place", "lang", "text").groupBy().applyInPandas(fit, "model binary").first()
    model.starts, model.kinds, model.weights, model.bias, model.temperature = pickle.loads(fitted["model"])
    return model


def predicted(model: LanguageModel, text: str = "text") -> Column:
    """A struct of the language of a text column and the calibrated probability of it."""

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        # One text at a time is a Python object.
        found = [model.predict(t.as_py()) for t in texts]
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        return pa.array([{"lang": lang, "score": score} for lang, score in found], kind)

    # Otherwise Spark runs it again for each use of the result.
    return predict.asNondeterministic()(F.col(text))


def identify_languages(docs: DataFrame) -> DataFrame:
    """The language of each text of ``docs`` (doc_id, text, lang), learned from four of five folds.

    Only documents outside fold 0 with a text and a ``lang`` are learned from; a prediction
    depends on the text alone. Returns ``doc_id``, ``held_out`` (in fold 0), ``lang_pred`` and
    ``score``. A text that is null or has no letter gets ``und`` and 0, as does every text if
    there is nothing to learn from. Repeated rows get a row each; other columns are ignored.
    """
    model = train_language_model(docs.where(fold() != 0))
    found = docs.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), predicted(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_identified(docs: DataFrame, languages: Collection[str] | None = None, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text is in one of ``languages`` (default: any that can be learned).

    A text goes if it has no letter, if its language isn't among them, or if that language's
    probability is below ``least_score``. A row that stays and has no ``lang`` gets the predicted one.
    Without any labelled document languages can't be told apart. Then every text with a letter
    stays, unless ``languages`` are given.
    """
    model = train_language_model(docs.where(fold() != 0))
    if not model.languages and languages is None:

        @F.arrow_udf("boolean")
        def lettered(texts: pa.Array) -> pa.Array:
            return pa.array([has_letter(t.as_py()) for t in texts], pa.bool_())

        return docs.where(lettered(F.col("text")))
    found = free_name(docs, "found")
    named = docs.withColumn(found, predicted(model))
    stays = (F.col(found)["lang"] != UNDETERMINED) & (F.col(found)["score"] >= least_score)
    if languages is not None:
        stays &= F.col(found)["lang"].isin(*languages)
    return named.where(stays).withColumn("lang", F.coalesce("lang", F.col(found)["lang"])).select(docs.columns)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, with a probability."""
    return identify_languages(read_table(spark, sf_dir, "documents"))
