"""A logistic scorer over hashed features, learned by FTRL-proximal (McMahan et al. 2013).

Every coordinate has a learning rate of its own, which falls with the
gradients it has seen, and an L1 penalty keeps those that say little at
exactly zero. What is left is small enough to send along with every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrlens.llm.words import Words, cut_words, slices

#: Features of the words of several texts: text number, hashed feature and value, one row per text and feature.
Features = Callable[[Words], tuple[np.ndarray, np.ndarray, np.ndarray]]
BITS = 20


@dataclass
class LinearModel:
    """Feature weights; a text's score is the logistic of ``offset`` and the weights of its features."""

    features: Features
    offset: float
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def score(self, texts: pa.Array) -> np.ndarray:
        text, ids, values = self.features(cut_words(texts))
        at = np.minimum(np.searchsorted(self.ids, ids), max(len(self.ids) - 1, 0))
        hit = self.ids[at] == ids if len(self.ids) else np.zeros(len(ids), bool)
        sums = np.bincount(text[hit], self.weights[at[hit]] * values[hit], len(texts))
        return 1 / (1 + np.exp(-np.clip(self.offset + sums, -30, 30)))


def learn(rows: list[tuple[np.ndarray, np.ndarray, float]], offset: float, rate: float, l1: float, l2: float = 0.1, passes: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Ids and weights of the features that matter, from rows of (ids, values, target between 0 and 1)."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(ids):
        drawn = z[ids]
        return np.where(np.abs(drawn) > l1, (np.sign(drawn) * l1 - drawn) / ((1 + np.sqrt(n[ids])) / rate + l2), 0.0)

    for _ in range(passes):
        for ids, values, target in rows:
            w = weights(ids)
            gradient = (1 / (1 + np.exp(-np.clip(offset + w @ values, -30, 30))) - target) * values
            squares = n[ids] + gradient**2
            z[ids] += gradient - (np.sqrt(squares) - np.sqrt(n[ids])) / rate * w
            n[ids] = squares
    ids = np.flatnonzero(np.abs(z) > l1)
    return ids, weights(ids)


def fit_linear(examples: DataFrame, features: Features, rate: float, l1: float) -> LinearModel:
    """Learn from ``examples`` (``doc_id``, ``text``, ``target`` from 0 to 1), whose number the caller bounds.

    They are read in one task, in a pseudorandom order that does not change
    between runs. Without examples every score is that of a target seen once
    in four times.
    """
    rows, total = examples.agg(F.count("target"), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    share = (total + 0.5) / (rows + 2)
    offset = float(np.log(share / (1 - share)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in slices(batch, "text"):
                text, ids, values = features(cut_words(part.column("text")))
                ends = np.searchsorted(text, np.arange(len(part) + 1))
                targets = part.column("target").to_numpy(zero_copy_only=False)
                held += [(ids[a:b].astype(np.int32), values[a:b].astype(np.float32), y) for a, b, y in zip(ends, ends[1:], targets)]
        ids, weights = learn(held, offset, rate, l1)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(weights)], ["id", "weight"])

    ordered = examples.where("target IS NOT NULL").repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    found = ordered.select("text", "target").mapInArrow(train, "id long, weight double").toPandas().sort_values("id")
    return LinearModel(features, offset, found["id"].to_numpy(np.int64), found["weight"].to_numpy(float))


def with_score(docs: DataFrame, model: LinearModel, column: str) -> DataFrame:
    """``docs`` with the score of each row's whole ``text`` as ``column``; a column of that name is replaced."""
    kept = [f for f in docs.schema.fields if f.name.lower() != column.lower()]
    names = [f.name for f in kept]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part.column("text")), pa.float64())], [*names, column])

    return docs.select(*names).mapInArrow(score, T.StructType([*kept, T.StructField(column, T.DoubleType())]))


def per_text(text: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different features, in order, and how often it has each."""
    found, counts = np.unique((text.astype(np.int64) << BITS) | ids.astype(np.int64), return_counts=True)
    return found >> BITS, found & ((1 << BITS) - 1), counts
