"""Ranked full-text search: the best documents for each of a set of queries.

Documents are indexed in parts of bounded size. Each term has a list of the
documents that hold it, with the term's impact on their scores, and a sparse
table that gives the highest impact in any range of the list at once. The sum
of these over a query's terms bounds the score of every document in an
interval. The search takes the intervals with the highest bounds first, scores
the document of the greatest impact there, and goes on with the intervals on
both sides of it, until no bound reaches the worst document worth keeping.
Documents of similar length lie side by side, since length weighs on every
impact; that keeps bounds close.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrlens.llm.words import cut_words, slices
from adrlens.session import stored

MOST = 50
#: Entries of term lists indexed at once.
INDEXED = 1 << 19
#: Intervals split at once.
SPLITS = 256
#: Text of queries searched in one pass over the documents.
BLOCK_CHARS = 1 << 20

_IS_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_FOLDED = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint64) + np.uint64(1)


def cut_terms(texts: pa.Array):
    """Runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return cut_words(texts, inside=_IS_TERM, weights=_FOLDED)


class Index:
    """Term lists of some documents, with a sparse table of range maxima."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        self.keys = term * n_docs + doc
        order = np.argsort(self.keys)
        self.keys, self.doc, self.impact, self.n_docs = self.keys[order], doc[order], np.append(impact[order], 0), n_docs
        self.at = np.searchsorted(self.keys, np.arange(n_terms + 1) * n_docs)
        longest = int(np.diff(self.at).max(initial=1))
        #: Level k, place i: where the highest impact of the 2 ** k entries from i on is.
        self.highest = [np.arange(len(order), dtype=np.int32)]
        while 2 << len(self.highest) - 1 <= longest:
            a, step = self.highest[-1], 1 << len(self.highest) - 1
            b = np.append(a[step:], a[len(a) - step :])
            self.highest.append(np.where(self.impact[a] >= self.impact[b], a, b))
        self.highest = np.stack(self.highest) if len(order) else np.zeros((1, 1), np.int32)

    def range_maximum(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the highest impact of each range is; for an empty range, a place past the end, of impact 0."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        some = size > 0
        a = self.highest[level, np.where(some, low, 0)]
        b = self.highest[level, np.where(some, high - (1 << level), 0)]
        return np.where(some, np.where(self.impact[a] >= self.impact[b], a, b), len(self.doc))

    def search(self, terms: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that score ``least`` or more, up to the ``most`` best and those that tie with the last; and their scores."""
        terms = terms[self.at[terms + 1] > self.at[terms]]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        low, high = self.at[terms][None], self.at[terms + 1][None]
        open_low, open_high, open_bound, open_split = low[:0], high[:0], scores, docs
        while True:
            if len(terms) and len(low):
                peak = self.range_maximum(low, high)
                impact = self.impact[peak]
                bound = impact.sum(axis=1)
                split = self.doc[np.minimum(peak[np.arange(len(peak)), impact.argmax(axis=1)], len(self.doc) - 1)]
                open_low, open_high = np.concatenate([open_low, low]), np.concatenate([open_high, high])
                open_bound, open_split = np.concatenate([open_bound, bound]), np.concatenate([open_split, split])
            keep = open_bound >= least
            open_low, open_high, open_bound, open_split = open_low[keep], open_high[keep], open_bound[keep], open_split[keep]
            if not len(open_bound):
                return docs, scores
            first = np.argpartition(-open_bound, SPLITS)[:SPLITS] if len(open_bound) > SPLITS else np.arange(len(open_bound))
            low, high, split = open_low[first], open_high[first], open_split[first]
            rest = np.ones(len(open_bound), bool)
            rest[first] = False
            open_low, open_high, open_bound, open_split = open_low[rest], open_high[rest], open_bound[rest], open_split[rest]
            wanted = terms * self.n_docs + split[:, None]
            at = np.searchsorted(self.keys, wanted)
            holds = np.append(self.keys, -1)[at] == wanted
            docs, scores = np.append(docs, split), np.append(scores, np.where(holds, self.impact[at], 0).sum(axis=1))
            if len(scores) > most:
                least = max(least, int(np.partition(scores, len(scores) - most)[len(scores) - most]))
            docs, scores = docs[scores >= least], scores[scores >= least]
            low, high = np.concatenate([low, at + holds]), np.concatenate([at, high])


def _term_rows(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document with any term: how many it has, and which of the vocabulary how often."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = cut_terms(part.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[place] == words.hashes) if len(vocabulary) else place[:0]
            held, times = np.unique(words.text_of_word()[known] * len(vocabulary) + place[known], return_counts=True)
            text, term = np.divmod(held, max(len(vocabulary), 1))
            at = pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(values, pa.int32())) for values in (term, times)]
            n = np.diff(words.offsets)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), *lists], ["doc_id", "n", "terms", "times"]).filter(pa.array(n > 0))


def _best_rows(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_words: int, most: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each query."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def search(part: pa.Table) -> None:
        part = part.sort_by("n").combine_chunks()
        ids, n, size = part.column("doc_id").to_numpy(), part.column("n").to_numpy(), pc.list_value_length(part.column("terms")).to_numpy()
        term, times = (part.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        length = np.repeat(50 + 50 * n * n_docs // n_words, size)
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length))
        index = Index(term, np.repeat(np.arange(len(part)), size), impact, len(weights), len(part))
        for i, terms in enumerate(queries):
            own, scores = best[i]
            docs, found = index.search(terms, most, int(scores[-1]) if len(scores) == most else 1)
            own, scores = np.append(own, ids[docs]), np.append(scores, found)
            order = np.lexsort((own, -scores))[:most]
            best[i] = own[order], scores[order]

    waiting, entries = [], 0
    for batch in batches:
        waiting.append(batch)
        entries += len(pc.list_flatten(batch.column("terms")))
        if entries >= INDEXED:
            search(pa.Table.from_batches(waiting))
            waiting, entries = [], 0
    if waiting:
        search(pa.Table.from_batches(waiting))
    item = np.repeat(np.arange(len(queries)), [len(own) for own, _ in best])
    yield pa.RecordBatch.from_arrays(
        [pa.array(item), *(pa.array(np.concatenate([b[k] for b in best] or [item])) for k in (0, 1))], ["item", "doc_id", "score"]
    )


def _query_blocks(queries: DataFrame) -> Iterator[list]:
    """The queries in blocks of bounded size."""
    items = queries.select("item_id", "text").where("text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()


def search_documents(docs: DataFrame, queries: DataFrame, most: int = MOST) -> DataFrame:
    """The ``most`` highest-scoring documents of each query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``. A document's score sums, over the different terms of the query,
    the term's rarity times its saturated frequency in the document, which
    counts less in long documents; all in whole numbers. Equal scores are
    ordered by doc_id, and documents that share no term with a query are
    never returned. Terms are told apart by 64-bit hashes.

    Null and empty texts have no terms; such queries return nothing. Documents
    without a doc_id take no part. Rows that repeat a doc_id are documents of
    their own; rows of queries that repeat an item_id are one query with the
    terms of all.
    """
    known, found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL"), None
    queries = queries.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    for rows in _query_blocks(queries):
        words = cut_terms(pa.array([r.text for r in rows], pa.string()))
        vocabulary, term = np.unique(words.hashes, return_inverse=True)
        terms = [np.unique(term[a:b]) for a, b in zip(words.offsets, words.offsets[1:])]
        held = stored(known.mapInArrow(lambda b, vocabulary=vocabulary: _term_rows(b, vocabulary), "doc_id long, n long, terms array<int>, times array<int>"), "terms")
        n_docs, n_words = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
        holders = np.zeros(len(vocabulary), np.int64)
        for r in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of these queries
            holders[r["term"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

        def search(batches: Iterator[pa.RecordBatch], terms=terms, weights=weights, n_docs=n_docs, n_words=n_words) -> Iterator[pa.RecordBatch]:
            return _best_rows(batches, terms, weights, n_docs, n_words, most)

        items = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        block = held.mapInArrow(search, "item long, doc_id long, score long").join(items, "item")
        found = block if found is None else found.union(block)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
