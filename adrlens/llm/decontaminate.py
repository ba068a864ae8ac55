"""Find documents that hold a benchmark item, also with words changed.

A walk (Chakraborty, Goldenberg and Koucký 2016) reads a word sequence from
its start: at each step it notes the word it stands on, and a random bit of
step and word decides whether it moves on. Two walks over sequences that
differ by few edits soon run in step again, so their notes agree at most
steps: edit distance has become Hamming distance. Each of many repeats samples
a few steps of a walk of its own as a hash key. Windows of the documents that
share a key with an item are aligned with it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrlens.llm.edits import closest_passage
from adrlens.llm.tables import free_name
from adrlens.llm.words import cut_words, grams, mix, slices

SIMILARITY = 0.8
#: With 24 repeats of 2 sampled steps, at least 97 in 100 passages at the similarity of 0.8 are found, as the tests require.
REPEATS = 24
SAMPLES = 2
#: Characters of benchmark text sent to the tasks at once.
BLOCK_CHARS = 16_000_000


def _walk_keys(hashes: np.ndarray, starts: np.ndarray, steps: int, repeat: int, samples: int) -> np.ndarray:
    """Key of the walk from each start: the words it stands on at the repeat's sampled steps."""
    draw = np.random.default_rng([steps, repeat, samples])
    sampled = set(draw.choice(steps, min(samples, steps), replace=False).tolist())
    coins = draw.integers(1, 1 << 62, steps).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    at, keys = starts.copy(), np.zeros(len(starts), np.uint64)
    for step in range(max(sampled) + 1):
        word = hashes[at]
        if step in sampled:
            keys = mix(keys * np.uint64(3) + word)
        at += ((word * coins[step]) >> np.uint64(63)).astype(np.int64)
    return keys


class ItemIndex:
    """Benchmark items by the keys of their walks, in classes of similar length."""

    def __init__(self, ids: list[int], texts: list[str], similarity: float = SIMILARITY, repeats: int = REPEATS, samples: int = SAMPLES):
        words = cut_words(pa.array(texts, pa.string()), plain=True)
        self.ids, self.repeats, self.samples = ids, repeats, samples
        self.items = [words.hashes[a:b] for a, b in zip(words.offsets, words.offsets[1:])]
        self.edits = [int((1 - similarity) * len(x) + 1e-9) for x in self.items]
        classes: dict[int, list[int]] = {}
        for i, x in enumerate(self.items):
            if len(x):
                classes.setdefault(len(x).bit_length(), []).append(i)
        self.classes = [self._of_class(members) for members in classes.values()]

    def _of_class(self, members: list[int]) -> dict:
        shortest = min(len(self.items[i]) for i in members)
        # Edits cut an item into at most edits + 1 pieces, so one piece this long is left unchanged.
        run = min(-(-(len(self.items[i]) - self.edits[i]) // (self.edits[i] + 1)) for i in members)
        runs = np.unique(np.concatenate([grams(self.items[i], run) for i in members]))
        seen = np.zeros(1 << 20, bool)
        seen[runs >> np.uint64(44)] = True
        # A step moves on with probability 1/2, so a walk of this length ends within the item nearly always.
        steps = max(1, int(1.4 * shortest))
        padded = np.concatenate([np.concatenate([self.items[i], np.zeros(steps, np.uint64)]) for i in members])
        starts = np.cumsum([0] + [len(self.items[i]) + steps for i in members])[:-1]
        keys = []
        for repeat in range(self.repeats):
            key = _walk_keys(padded, starts, steps, repeat, self.samples)
            order = np.argsort(key)
            keys.append((key[order], np.array(members)[order]))
        reach = max(len(self.items[i]) + self.edits[i] for i in members)
        return {"run": run, "runs": runs, "seen": seen, "steps": steps, "keys": keys, "reach": reach}

    def _candidates(self, hashes: np.ndarray, group: dict) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows, and items, that share a key."""
        runs = grams(hashes, group["run"])
        hits = np.flatnonzero(group["seen"][runs >> np.uint64(44)])
        hits = hits[np.isin(runs[hits], group["runs"])]
        # Windows that hold no unchanged run of any item are too far from all of them.
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, np.maximum(hits - group["reach"], 0), 1)
        np.add.at(change, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(change)[:-1])
        padded = np.concatenate([hashes, np.zeros(group["steps"], np.uint64)])
        found = []
        for repeat, (keys, members) in enumerate(group["keys"]):
            key = _walk_keys(padded, starts, group["steps"], repeat, self.samples)
            low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            n = high - low
            place = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append(np.stack([np.repeat(starts, n), members[place]]))
        return tuple(np.concatenate(found, axis=1))

    def find(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """(text number, item id, edits) for each item that a text holds within the allowed edits."""
        words = cut_words(texts, plain=True)
        out = []
        for group in self.classes:
            if len(words.hashes) < group["run"]:
                continue
            starts, items = self._candidates(words.hashes, group)
            text = np.searchsorted(words.offsets, starts, "right") - 1
            order = np.lexsort((starts, items, text))
            starts, items, text = starts[order], items[order], text[order]
            # Candidates of one text and item that overlap are aligned together.
            new = np.ones(len(starts), bool)
            new[1:] = (items[1:] != items[:-1]) | (text[1:] != text[:-1]) | (starts[1:] - starts[:-1] > group["reach"])
            first = np.flatnonzero(new)
            for a, b in zip(first, np.append(first[1:], len(starts))):
                item, t = int(items[a]), int(text[a])
                low = max(starts[a] - self.edits[item], words.offsets[t])
                high = min(starts[b - 1] + group["reach"], words.offsets[t + 1])
                edits, _ = closest_passage(self.items[item].tolist(), words.hashes[low:high].tolist())
                if edits <= self.edits[item]:
                    out.append((t, self.ids[item], edits))
        return out


def _indexes(benchmark: DataFrame, similarity: float) -> Iterator[ItemIndex]:
    """The benchmark's items in blocks of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield ItemIndex([r.item_id for r in rows], [r.text for r in rows], similarity)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id``, ``item_id`` and ``edits``, the fewest.

    A document holds an item when some passage of it becomes the item by edits
    to at most 1 - ``similarity`` of the item's words, ignoring case and
    punctuation at the end of words. Null and empty texts and items match
    nothing; a document that repeats its id or the item has one row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    found = None
    for index in _indexes(benchmark, similarity):

        def rows(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    hits = index.find(part.column("text"))
                    ids = part.column("doc_id").take(pa.array([t for t, _, _ in hits], pa.int64()))
                    yield pa.RecordBatch.from_arrays([ids, pa.array([i for _, i, _ in hits], pa.int64()), pa.array([e for _, _, e in hits], pa.int64())], ["doc_id", "item_id", "edits"])

        block = texts.mapInArrow(rows, "doc_id long, item_id long, edits long")
        found = block if found is None else found.union(block)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item (see ``benchmark_matches``)."""
    lowered, names, schema = free_name(docs, "lowered"), docs.columns, docs.schema
    for index in _indexes(benchmark, similarity):

        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, lowered):
                    keep = np.ones(len(part), bool)
                    keep[[t for t, _, _ in index.find(part.column(lowered))]] = False
                    yield part.select(names).filter(pa.array(keep))

        docs = docs.withColumn(lowered, F.lower("text")).mapInArrow(clean, schema)
    return docs
