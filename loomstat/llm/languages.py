"""Language identification from averaged subword embeddings.

A text's letters are cut into overlapping pairs and triples, each hashed to an embedding. The
average embedding goes through a linear softmax over the languages seen in training. Stochastic
gradient descent trains on random excerpts, so short texts are known as well as long ones.
Scores are calibrated on excerpts set aside, which also set the score below which a prediction
counts as unreliable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.sources.tables import read_table

UNDETERMINED = "und"
TRAINING_ROWS = 800
"""Documents per language that training reads, on average."""
TRAINING_CHARACTERS = 2_000
"""Training reads a stretch of so many characters of each of them, which bounds its memory."""
TRAINING_ROWS_IN_ALL = 100_000
"""Beyond 125 languages, each gets an equal share of so many documents."""
BUCKETS = 1 << 16
DIMENSIONS = 12
RELIABLE_ACCURACY = 0.98
HELD_OUT_FOLDS = 3


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subwords(text: str | None) -> np.ndarray:
    """Buckets of all letter pairs and triples of a text, word ends included; none without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.int64)
    starts = letter & ~np.concatenate([[False], letter[:-1]])
    # Each run of other characters becomes one space: the one before the next word.
    codes = np.where(letter, codes, 32)
    keep = letter | np.concatenate([starts[1:], [False]])
    codes = np.concatenate([[32], codes[keep], [32]]).astype(np.uint64)
    pairs = codes[:-1] * np.uint64(0x9E3779B1) + codes[1:] * np.uint64(0x85EBCA77)
    triples = pairs[:-1] * np.uint64(31) + codes[2:] * np.uint64(0xC2B2AE3D)
    mixed = np.concatenate([pairs, triples])
    return ((mixed ^ (mixed >> np.uint64(15))) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Languages, embeddings per bucket, and the weights that turn their average into log-odds.

    For few languages the weights are multiplied out after training (``output`` is None): then
    ``table`` holds what each bucket adds to each language's log-odds, and averages stay the same.
    """

    languages: list[str]
    table: np.ndarray
    output: np.ndarray | None
    bias: np.ndarray
    temperature: float = 1.0
    reliable: float = 0.0

    def probabilities(self, buckets: np.ndarray) -> np.ndarray:
        mean = self.table[buckets].mean(axis=0, dtype=float)
        odds = ((mean if self.output is None else mean @ self.output) + self.bias) / self.temperature
        odds = np.exp(odds - odds.max())
        return odds / odds.sum()


def fit_language_model(texts: list[str], languages: list[str], epochs: int = 12, rate: float = 0.5,
                       seed: int = 7) -> LanguageModel:
    """Train on texts and their languages; every fifth text is set aside for calibration."""
    names = sorted(set(languages))
    known = [(subwords(t), names.index(lang)) for t, lang in zip(texts, languages)]
    known = [(b, y) for b, y in known if len(b)]
    rng = np.random.default_rng(seed)
    known = [known[i] for i in rng.permutation(len(known))]
    embeddings = rng.normal(scale=0.1, size=(BUCKETS, DIMENSIONS))
    output, bias = np.zeros((DIMENSIONS, len(names))), np.zeros(len(names))
    train = [known[i] for i in range(len(known)) if i % 5 != 4]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(train)):
            buckets, label = train[i]
            part = _excerpt(buckets, rng)
            mean = embeddings[part].mean(0)
            error = _softmax(mean @ output + bias)
            error[label] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            np.subtract.at(embeddings, part, step * 10 * back / len(part))
    if len(names) <= DIMENSIONS:
        embeddings, output = embeddings @ output, None
    model = LanguageModel(names, embeddings.astype(np.float32), output, bias)
    _calibrate(model, [(_excerpt(b, rng), y) for b, y in known[4::5] for _ in range(3)])
    return model


def _excerpt(buckets: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The pairs and triples of a random stretch of 4 to 400 letters."""
    pairs = (len(buckets) + 1) // 2
    size = min(pairs, int(4 * 100 ** rng.random()))
    start = int(rng.integers(0, pairs - size + 1))
    return np.concatenate([buckets[start:start + size], buckets[pairs + start:pairs + start + size - 1]])


def _softmax(odds: np.ndarray) -> np.ndarray:
    values = np.exp(odds - odds.max())
    return values / values.sum()


def _calibrate(model: LanguageModel, aside: list[tuple[np.ndarray, int]]) -> None:
    """Choose the temperature with the least log loss, then the score that marks reliable answers."""
    if not aside:
        return
    labels = np.array([y for _, y in aside])

    def answers(temperature: float) -> np.ndarray:
        model.temperature = temperature
        return np.stack([model.probabilities(b) for b, _ in aside])

    losses = {t: -np.log(answers(t)[np.arange(len(labels)), labels] + 1e-12).mean()
              for t in np.geomspace(0.25, 4, 17)}
    chances = answers(float(min(losses, key=losses.get)))
    score, right = chances.max(1), chances.argmax(1) == labels
    order = np.argsort(-score)
    accuracy = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(accuracy >= RELIABLE_ACCURACY)
    model.reliable = float(score[order[enough[-1]]]) if len(enough) else 1.0


def train_on_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> LanguageModel:
    """Train on a bounded sample of the documents whose language is given.

    About ``TRAINING_ROWS`` documents of every language take part, chosen by a hash of their id, so
    that rare languages count as much as common ones, each with one stretch of its text. Rows that
    share an id, or have none, count as one per language, so the sample stays bounded.
    """
    text = F.col(text_col).cast("string")
    start = F.pmod(F.xxhash64(F.col(id_col), F.lit("start")), F.greatest(F.length(text) - TRAINING_CHARACTERS, F.lit(0)) + 1)
    labelled = (docs.where(F.col(lang_col).isNotNull() & (F.length(text) > 0))
                .select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                        text.substr(start.cast("int") + 1, F.lit(TRAINING_CHARACTERS)).alias("text")))
    sizes = labelled.groupBy("lang").count()
    wanted = min(TRAINING_ROWS, TRAINING_ROWS_IN_ALL / max(sizes.count(), 1))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    # One short row per language, of which the model holds as many.
    rows = (labelled.join(F.broadcast(sizes), "lang").where(draw * F.col("count") < wanted)
            .groupBy("id", "lang").agg(F.min("text").alias("text"))
            .toPandas().sort_values(["id", "text"]))
    return fit_language_model(rows["text"].tolist(), rows["lang"].tolist())


def _predict_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel):
    for batch in batches:
        languages, scores = [], []
        for text in batch.column(1):
            buckets = subwords(text.as_py())
            if len(buckets) and model.languages:
                chances = model.probabilities(buckets)
                best = int(chances.argmax())
                languages.append(model.languages[best])
                scores.append(float(chances[best]))
            else:
                languages.append(UNDETERMINED)
                scores.append(0.0)
        reliable = np.array(scores) >= max(model.reliable, 1e-9)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
             pa.array(reliable)], names=["id", "lang_pred", "score", "reliable"])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict the language of every row's whole text.

    Returns the id, ``lang_pred``, ``score`` (calibrated chance that it is right) and
    ``reliable`` (whether the score reaches the level at which 98% of answers were right). Null
    texts and texts without a letter are ``und`` with score 0. Other columns are not read.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    columns = f"id {slim.schema['id'].dataType.simpleString()}, lang_pred string, score double, reliable boolean"
    return slim.mapInArrow(partial(_predict_batches, model=model), columns).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % HELD_OUT_FOLDS == 1, F.lit(False))


def document_languages_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of all ``documents``, learning from those not held out."""
    docs = read_table(spark, base_dir, "documents")
    predicted = identify_languages(docs, train_on_documents(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "reliable")
