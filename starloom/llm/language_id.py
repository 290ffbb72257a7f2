"""Language identification by sparse multinomial logistic regression on character n-grams.

A text is lower-cased, everything but letters becomes a space, and the
n-grams of one to three characters are hashed to ``FEATURES`` numbers.  A
feature's value is its share of the text's n-grams times its inverse document
frequency over all labelled documents.  The weights are fitted with the
follow-the-regularised-leader rule under an elastic-net penalty, which leaves
most of them zero.  A temperature fitted on rows kept apart from the training
turns the scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16
ORDERS = 3
# Labelled rows of each language that the weights are fitted on, about; counts and frequencies cover all rows.
ROWS_PER_LANGUAGE = 1_500
UNDETERMINED = "und"
SPACE = ord(" ")
# Characters of a text that are worked on at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 18

_letters: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    if not _letters:
        table = np.full(0x110000, SPACE, np.uint32)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                table[code] = ord(char.lower()[0])
        _letters.append(table)
    return _letters[0]


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashed n-grams of a whole text, in pieces."""
    codes = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), np.uint32)
    letters = letter_table()
    for start in range(0, len(codes), CHUNK):
        # this piece's n-grams reach a little into the next piece
        some = letters[codes[start : start + CHUNK + ORDERS - 1]].astype(np.uint64)
        hashed = np.zeros(len(some), np.uint64)
        for order in range(ORDERS):
            hashed = hashed[: len(some) - order] * np.uint64(0x9E3779B97F4A7C15) + some[order:]
            mixed = (hashed * np.uint64(0xD6E8FEB86659FD93) + np.uint64(order)) >> np.uint64(48)
            grams = mixed[:CHUNK].astype(np.int64) & (FEATURES - 1)
            yield grams[some[: len(grams)] != SPACE] if order == 0 else grams


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    """Weights (features x languages, scaled by the inverse document frequencies), offsets and temperature."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str | None) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for grams in ngrams(text):
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
            count += len(grams)
        return total / max(count, 1) + self.offsets

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` and 0 for a text that is null or has no letter."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        chances = softmax(self.scores(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def document_frequencies(labelled: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and in how many of them each feature occurs, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen = np.zeros(FEATURES, bool)
                for grams in ngrams(text):
                    seen[grams] = True
                total += seen
                documents += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict(
            {"feature": np.append(at, FEATURES).astype("i4"), "n": np.append(total[at], documents)}
        )

    counts = labelled.select("text").mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n"))
    table = np.zeros(FEATURES + 1, np.int64)
    for feature, n in counts.collect():  # one small row for each feature at most
        table[feature] = n
    return int(table[-1]), table[:-1]


def sparse_rows(texts: list[str], idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    rows = []
    for text in texts:
        grams = np.concatenate([np.empty(0, np.int64), *ngrams(text)])
        at, n = np.unique(grams, return_counts=True)
        rows.append((at, n / max(len(grams), 1) * idf[at]))
    return rows


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    languages: int,
    rate: float = 1.0,
    l1: float = 0.002,
    l2: float = 0.001,
    epochs: int = 3,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader: after every row the weights that suit all gradients so far best.

    The last feature is a constant, which gives each language its offset.
    """
    pull, squares = np.zeros((FEATURES + 1, languages)), np.zeros((FEATURES + 1, languages))

    def weights(at) -> np.ndarray:
        z, n = pull[at], squares[at]
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1.0 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values = np.append(rows[i][0], FEATURES), np.append(rows[i][1], 0.1)
            now = weights(at)
            error = softmax(values @ now)
            error[labels[i]] -= 1.0
            gradient = np.outer(values, error)
            grown = squares[at] + gradient**2
            pull[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    found = weights(slice(None))
    return found[:-1], found[-1] * 0.1


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the right languages of rows kept apart are likeliest."""
    options = np.geomspace(0.02, 20, 200)
    own = np.arange(len(labels))
    loss = [-np.log(softmax(scores / t)[own, labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, seed: int = 0) -> LanguageModel:
    """Fit a model on ``labelled`` (doc_id, text, lang); rows without text or language are left out.

    Document frequencies come from all rows.  The weights are fitted on about
    ``rows_per_language`` whole texts of each language, chosen by a seeded hash
    of the row; a fifth of those is kept apart for the temperature.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(0))
    documents, frequencies = document_frequencies(labelled)
    idf = np.log((1 + documents) / (1 + frequencies)) + 1

    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "lang", "text"), F.lit(1 << 30)) / (1 << 30)
    bound = F.coalesce(*[F.when(F.col("lang") == k, rows_per_language / n) for k, n in counts.items()])
    sample = labelled.withColumn("draw", draw).where(F.col("draw") < bound)
    # equal rows are drawn together, however many there are, so each counts once
    sample = sample.distinct().orderBy("draw", "doc_id").toPandas()
    rows = sparse_rows(sample["text"].tolist(), idf)
    labels = sample["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy()
    apart = np.arange(len(rows)) % 5 == 4
    weights, offsets = fit_weights([rows[i] for i in np.flatnonzero(~apart)], labels[~apart], len(languages), seed=seed)
    model = LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), offsets)
    if apart.any():
        scores = np.array([rows[i][1] @ weights[rows[i][0]] + offsets for i in np.flatnonzero(apart)])
        model.temperature = fit_temperature(scores, labels[apart])
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs`` from the column ``text`` alone.

    Columns of these names in the input are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # features x languages small numbers

    @F.arrow_udf("lang string, chance double")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            names=["lang", "chance"],
        )

    found = docs.drop("lang_pred", "score").withColumn("_found", predicted(F.col("text")))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.chance")}).drop("_found")
