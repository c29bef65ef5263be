"""Text quality from how well a text compresses with good and with bad examples.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text is cut into pieces of `PIECE` bytes, each piece is
compressed with either dictionary, and the difference between the two total
sizes, divided by their sum, tells which examples it resembles. A logistic curve
fitted on further labelled texts turns that difference into the probability of
the label "good".

Training reads a bounded sample: `rows` texts of each label for the dictionaries
and as many for the curve. The dictionaries learn from `dictionary_pieces` pieces of
a text, spread evenly over all of it, so that long texts do not outweigh the others.
The curve and the scores come from whole texts. Only the pieces and one number for
each text of the curve leave the executors.

Defined results: null and empty texts get the score of a size difference of zero;
rows with a null label are not learned from; without examples of both labels
every text gets the share of good labels (1.0 if there are no labels at all).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapaudit.llm.text import per_worker, texts

PIECE = 1024
DICTIONARY_BYTES = 32_000
LEVEL = 3


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE] for i in range(0, len(text), PIECE)]


def _spread_pieces(text: bytes, most: int) -> list[bytes]:
    found = _pieces(text)
    n = min(len(found), most)
    return [found[i * len(found) // n] for i in range(n)]


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few examples to train on: they are the dictionary
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_dict_id=False,
                                    write_checksum=False, write_content_size=False)


def _fit_curve(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small ridge."""
    columns = np.stack([x, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ beta, -30, 30)))
        slope = columns.T @ (weight * (good - p)) - 1e-4 * beta
        bend = (columns * (weight * p * (1 - p))[:, None]).T @ columns + 1e-4 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        beta += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


@dataclass
class QualityModel:
    """Dictionaries of good and bad text and the curve from size difference to score."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def differences(self, column) -> np.ndarray:
        good, bad = _compressor(self.good), _compressor(self.bad)
        result = []
        for text in column:
            pieces = _pieces(text)
            like_good = sum(len(good.compress(piece)) for piece in pieces)
            like_bad = sum(len(bad.compress(piece)) for piece in pieces)
            result.append((like_bad - like_good) / max(like_bad + like_good, 1))
        return np.array(result, float) * 100

    def score(self, column) -> np.ndarray:
        x = self.differences(column) if self.slope else np.zeros(sum(1 for _ in column))
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.offset, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", rows: int = 1500, dictionary_pieces: int = 8) -> QualityModel:
    """Learn from the texts that `labels` marks 1 (good) or 0 (bad).

    `rows` texts of each label, and `dictionary_pieces` pieces of each, make the dictionaries.
    """
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    labels = labels.where("label in (0, 1) and id is not null")
    counts = dict(labels.groupBy("label").count().collect())
    total = sum(counts.values())
    if len(counts) < 2:
        share = counts.get(1, 0) / total if total else 1.0
        return QualityModel(b"", b"", 0.0, 30.0 if share else -30.0)
    order = F.xxhash64("id")
    chosen = [labels.where(F.col("label") == label).orderBy(order, "id").limit(2 * rows)
              for label in (0, 1)]
    sample = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .join(F.broadcast(chosen[0].union(chosen[1])), "id")  # at most 4 * rows ids
              .select("label", order.alias("place"), "text").checkpoint())

    @F.arrow_udf("array<binary>")
    def pieces(column: pa.Array) -> pa.Array:
        return pa.array([_spread_pieces(text, dictionary_pieces) for text in texts(column)], pa.list_(pa.binary()))

    examples = sorted((row.place, [bytes(piece) for piece in row.pieces], row.label) for row in
                      sample.select("label", "place", pieces("text").alias("pieces")).collect())
    by_label = {label: [row for row in examples if row[2] == label] for label in (0, 1)}
    if not all(by_label.values()):
        return QualityModel(b"", b"", 0.0, float(np.log((counts[1] + 1) / (counts[0] + 1))))
    # The curve is fitted on texts that are not in the dictionaries, if there are enough.
    last = {label: found[max(1, len(found) // 2) - 1][0] for label, found in by_label.items()}
    model = QualityModel(*[_dictionary([piece for place, found, _ in by_label[label] if place <= last[label]
                                        for piece in found]) for label in (1, 0)])
    difference = _measure(docs, model, QualityModel.differences, "text")
    measured = sorted(sample.select("label", "place", difference).collect())
    held = {}
    for label in (0, 1):
        own = [row for row in measured if row[0] == label]
        held[label] = [x for _, place, x in own if place > last[label]] or [x for _, _, x in own]
    x = np.array(held[0] + held[1])
    good = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    weight = np.repeat([counts[0] / total / len(held[0]), counts[1] / total / len(held[1])],
                       [len(held[0]), len(held[1])]) * len(x)
    model.slope, model.offset = _fit_curve(x, good, weight)
    return model


def quality_score(docs: DataFrame, model: QualityModel, text_column: str = "text") -> Column:
    """Probability (0 to 1) that a text deserves the label "good"."""
    return _measure(docs, model, QualityModel.score, text_column)


def _measure(docs: DataFrame, model: QualityModel, method: Callable, text_column: str) -> Column:
    """A number for each text by a method of the model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries, 64 KB
    ready = per_worker(lambda: shared.value)

    @F.arrow_udf("double")
    def measure(column: pa.Array) -> pa.Array:
        return pa.array(method(ready(), list(texts(column))), pa.float64())

    return measure(text_column)
