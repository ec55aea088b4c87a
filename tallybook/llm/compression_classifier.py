"""A text classifier that asks which of two dictionaries compresses a text better.

One Zstandard dictionary is built from good and one from bad labelled text. Every
part of a text is compressed with both; the difference in size, relative to the sum,
says which kind of text it is closer to. A logistic curve fitted on other labelled
texts turns the mean difference and the worst part's difference into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 2048  # bytes compressed at a time
DICTIONARY_BYTES = 64 << 10
SAMPLE = 1500  # labelled texts per class that the model is fitted on
PARTS = 4000  # parts of such texts that a dictionary is built from


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def probability(self, features: np.ndarray) -> np.ndarray:
        z = np.column_stack([np.ones(len(features)), features]) @ np.array(self.weights)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class Measure:
    """Compresses texts with both dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self._by = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d),
                                             write_content_size=False, write_dict_id=False)
                    for d in (good, bad)]

    def __call__(self, text: str | None) -> tuple[float, float]:
        """Mean and lowest relative difference over the parts of the whole text; above
        zero means closer to good text."""
        raw = (text or "").encode()
        good, bad = self._by
        total = weight = 0.0
        lowest = 1.0
        for at in range(0, len(raw), PART):
            part = raw[at:at + PART]
            g, b = len(good.compress(part)), len(bad.compress(part))
            total += b - g
            weight += b + g
            if len(part) > PART // 8 or at == 0:
                lowest = min(lowest, (b - g) / (b + g))
        return (total / weight, lowest) if weight else (0.0, 0.0)


def _dictionary(parts: list[str]) -> bytes:
    raw = [part.encode() for part in parts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, raw).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself will do
        return b"".join(raw)[-DICTIONARY_BYTES:].ljust(8, b"\n")


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Ridge-regularised logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    ridge = 1e-3 * np.eye(len(w))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, parts: int = PARTS
        ) -> CompressionModel:
    """Fits on at most `sample` texts of each class, chosen by a hash of their ids.

    `docs` has (doc_id, text) and `labels` (doc_id, label) with label 1 for good and 0
    for bad text. Half of the texts build the dictionaries, from at most `parts` parts each
    that may lie anywhere in a text. The other half fits the curve and is measured whole,
    where it lies. Without texts of both classes the model is undecided: 0.5 for every text.
    """
    chosen = None
    for value in (0, 1):
        part = (labels.filter(F.col("label") == value).select("doc_id", "label")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most two samples of ids, so they fit into every task.
    texts = (docs.select("doc_id", "text").filter("text <> ''").join(F.broadcast(chosen), "doc_id")
             .withColumn("half", F.xxhash64("doc_id", F.lit("half")) % 2 == 0))
    places = F.sequence(F.lit(0), ((F.length("text") - 1) / PART).cast("int"))
    cut = texts.filter("half").select("doc_id", "label", "text", F.explode(places).alias("at")).select(
        "doc_id", "label", "at", F.substring("text", F.col("at") * PART + 1, F.lit(PART)).alias("part"))
    dictionaries = [_dictionary([r.part for r in cut.filter(F.col("label") == value).orderBy(
        F.xxhash64("doc_id", "at"), "doc_id", "at", "part").limit(parts).collect()]) for value in (1, 0)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = Measure(*dictionaries)
        for batch in batches:
            found = np.array([measure(t.as_py()) for t in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), *(pa.array(x.copy()) for x in found.T)],
                names=["label", "mean", "lowest"])

    rest = (texts.filter("NOT half").select(F.col("label").cast("int"), "text")
            .mapInArrow(run, "label int, mean double, lowest double").collect())
    measured = np.array(sorted(rest)).reshape(-1, 3)
    if len(set(measured[:, 0])) < 2:
        return CompressionModel(*dictionaries, (0.0, 0.0, 0.0))
    return CompressionModel(*dictionaries, _logistic(measured[:, 1:], measured[:, 0]))


def score(docs: DataFrame, model: CompressionModel, id_column: str = "doc_id",
          text: str = "text") -> DataFrame:
    """(id, score) of every whole text; null and empty texts measure as neither."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = Measure(shared.value.good, shared.value.bad)
        for batch in batches:
            features = np.array([measure(t.as_py()) for t in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(shared.value.probability(features))],
                names=[id_column, "score"])

    own = docs.select(id_column, F.col(text).alias("text"))
    return own.mapInArrow(run, f"{id_column} {own.schema[0].dataType.simpleString()}, score double")
