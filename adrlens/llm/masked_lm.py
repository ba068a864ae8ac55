"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it:
first its class, then the word within the class, both from the same view of
the neighbours. Classes are runs of words of similar frequency, so that common
words have small ones. A document's score is the sum of the log-probabilities
of its words, each given its neighbours.

The vocabulary grows with the corpus up to ``VOCABULARY`` words, which bounds
the network at 13 MB. All rarer words are predicted as one, and are equally likely
within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrlens.llm.words import Words, cut_words, mix, slices
from adrlens.session import stored

VOCABULARY = 1 << 15
#: Words seen less often are never told apart.
LEAST_COUNT = 5
CLASSES = 128
WIDTH = 32  # the last place of each vector is a bias
#: Neighbours: where they stand, which table has their vectors, and how much they count.
SIDES = ((-2, 0, 0.5), (-1, 0, 1.0), (1, 1, 1.0), (2, 1, 0.5))
#: Every word trains the network in one of these rounds.
ROUNDS = 2
RATE = 0.1
_BATCH = 1 << 14
_MOST_LOG_ODDS = np.float32(60)  # keeps exponentials within single precision


@dataclass
class Network:
    hashes: np.ndarray  # of the known words, ascending
    ranks: np.ndarray  # by frequency, of the words in ``hashes``; the next rank stands for all rare words
    starts: np.ndarray  # first rank of each class
    n_rare: int  # how many different rare words there are
    weights: np.ndarray  # a vector per rank (and for the text's edge) as earlier neighbour, as later one and as the word itself, then one per class

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Views of the weights: earlier and later neighbours, words, classes."""
        n = len(self.hashes) + 2
        return self.weights[:n], self.weights[n : 2 * n], self.weights[2 * n : 3 * n], self.weights[3 * n :]


def start_network(hashes: np.ndarray, counts: np.ndarray, n_rare: int, rare_count: int) -> Network:
    """A network that knows how common words are (most frequent first), but nothing yet about their neighbours."""
    n = np.append(counts, max(rare_count, 1)).astype(float)
    share = np.cumsum(np.sqrt(n))
    class_of = ((share - np.sqrt(n)) / share[-1] * CLASSES).astype(int)
    _, starts, class_of = np.unique(class_of, return_index=True, return_inverse=True)
    totals = np.bincount(class_of, n)
    order = np.argsort(hashes)
    size = len(n) + 1
    net = Network(hashes[order], order, starts, max(n_rare, 1), np.zeros((3 * size + len(starts), WIDTH), np.float32))
    before, after, words, classes = net.parts()
    for table in (before, after):
        table[:] = np.random.default_rng(0).normal(0, 0.1, table.shape)
    words[: len(n), -1] = np.log(n / totals[class_of])
    classes[:, -1] = np.log(totals / totals.sum())
    return net


def _ranks(net: Network, words: Words) -> np.ndarray:
    if not len(net.hashes):
        return np.zeros(len(words.hashes), np.int64)
    at = np.minimum(np.searchsorted(net.hashes, words.hashes), len(net.hashes) - 1)
    return np.where(net.hashes[at] == words.hashes, net.ranks[at], len(net.hashes))


def _neighbours(words: Words, ranks: np.ndarray, edge: int) -> np.ndarray:
    """Ranks of the words around each word; ``edge`` beyond its text."""
    n, reach = len(ranks), max(s for s, _, _ in SIDES)
    padded = np.pad(ranks, reach, constant_values=edge)
    text = np.pad(words.text_of_word(), reach, constant_values=-1)
    own = text[reach : reach + n]
    return np.stack([np.where(text[reach + s : reach + s + n] == own, padded[reach + s : reach + s + n], edge) for s, _, _ in SIDES], axis=1)


def _learn(weights: np.ndarray, squares: np.ndarray, rows: slice | np.ndarray, gradient: np.ndarray) -> None:
    """A gradient step (Adagrad) for some rows."""
    squares[rows] += gradient**2
    weights[rows] -= RATE * gradient / np.sqrt(squares[rows])


def predict(net: Network, around: np.ndarray, targets: np.ndarray, squares: np.ndarray | None = None) -> np.ndarray:
    """Log-probability of each target, which must ascend, given the ranks around it; with ``squares`` the network learns from them."""
    before, after, words, classes = net.parts()
    hidden = np.zeros((len(targets), WIDTH), np.float32)
    for s, (_, table, weight) in enumerate(SIDES):
        hidden += np.float32(weight) * (before, after)[table][around[:, s]]
    np.tanh(hidden, out=hidden)
    hidden[:, -1] = 1
    back = np.zeros_like(hidden)

    def choose(rows: slice, table: np.ndarray, options: slice, right: np.ndarray, first_row: int) -> np.ndarray:
        """Log-probability of the right one of some options, for some rows."""
        at = np.arange(len(right))
        odds = hidden[rows] @ table[options].T
        np.minimum(odds, _MOST_LOG_ODDS, out=odds)
        found = odds[at, right]
        np.exp(odds, out=odds)
        total = odds.sum(axis=1)
        found -= np.log(total)
        if squares is not None:
            error = np.divide(odds, total[:, None], out=odds)
            error[at, right] -= 1
            back[rows] += error @ table[options]
            _learn(table, squares[first_row : first_row + len(table)], options, error.T @ hidden[rows])
        return found

    kinds = np.searchsorted(net.starts, targets, "right") - 1
    size, ends = len(before), np.append(net.starts[1:], len(net.hashes) + 1)
    out = choose(slice(None), classes, slice(None), kinds, 3 * size)
    bounds = np.searchsorted(kinds, np.arange(len(net.starts) + 1))
    for k in np.flatnonzero(np.diff(bounds)):
        if ends[k] - net.starts[k] > 1:
            rows = slice(bounds[k], bounds[k + 1])
            out[rows] += choose(rows, words, slice(net.starts[k], ends[k]), targets[rows] - net.starts[k], 2 * size)
    if squares is not None:
        back *= 1 - hidden**2
        # Each neighbour's share of the gradient, summed for equal neighbours.
        places = np.concatenate([around[:, s] + table * size for s, (_, table, _) in enumerate(SIDES)])
        order = np.argsort(places, kind="stable")
        rows, first = np.unique(places[order], return_index=True)
        shares = np.concatenate([np.float32(weight) * back for _, _, weight in SIDES])
        _learn(net.weights, squares, rows, np.add.reduceat(shares[order], first, axis=0))
    return out


def fit_masked_lm(docs: DataFrame, rounds: int = ROUNDS) -> Network:
    """Count all words of ``docs`` and train the network on every one of them.

    In each round every task trains a copy of the network on its documents.
    The next round starts from the copies' mean, in which a word's vector
    weighs as much as a copy had to learn about it.
    """
    texts = docs.select(F.lower("text").alias("text")).where("text IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, n = np.unique(cut_words(part.column("text")).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])

    counts = stored(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    known = counts.where(F.col("n") >= LEAST_COUNT).orderBy(F.desc("n"), "word").limit(VOCABULARY).toArrow()
    different, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    net = start_network(known["word"].to_numpy().view(np.uint64), known["n"].to_numpy().astype(float), different - len(known), total - int(known["n"].to_numpy().sum()))
    columns = [f"w{i}" for i in range(WIDTH)]

    for turn in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn, start: Network = net) -> Iterator[pa.RecordBatch]:
            own = Network(start.hashes, start.ranks, start.starts, start.n_rare, start.weights.copy())
            squares = np.ones_like(own.weights)
            for batch in batches:
                for part in slices(batch, "text"):
                    words = cut_words(part.column("text"))
                    ranks = _ranks(own, words)
                    around = _neighbours(words, ranks, len(own.hashes) + 1)
                    place = np.arange(len(ranks), dtype=np.uint64) - np.repeat(words.offsets[:-1], np.diff(words.offsets)).astype(np.uint64)
                    chosen = np.flatnonzero(mix(words.hashes + place * np.uint64(977)) % np.uint64(rounds) == turn)
                    chosen = chosen[np.argsort(mix(chosen.astype(np.uint64)))]
                    for at in range(0, len(chosen), _BATCH):
                        rows = chosen[at : at + _BATCH]
                        rows = rows[np.argsort(ranks[rows], kind="stable")]
                        predict(own, around[rows], ranks[rows], squares)
            learned = squares.sum(axis=1, dtype=float) - WIDTH
            rows = np.flatnonzero(learned > 0)
            weights = own.weights[rows] * learned[rows, None]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(learned[rows]), *map(pa.array, weights.T.copy())], ["row", "learned", *columns])

        schema = "row long, learned double, " + ", ".join(f"{c} double" for c in columns)
        means = texts.mapInArrow(learn, schema).groupBy("row").agg(*[(F.sum(c) / F.sum("learned")).cast("float").alias(c) for c in columns]).toArrow()
        weights = net.weights.copy()
        rows = means["row"].to_numpy()
        for i, c in enumerate(columns):
            weights[rows, i] = means[c].to_numpy()
        net = Network(net.hashes, net.ranks, net.starts, net.n_rare, weights)
    return net


def word_log_likelihoods(net: Network, words: Words) -> np.ndarray:
    """Log-probability of each word, given its neighbours."""
    ranks = _ranks(net, words)
    around = _neighbours(words, ranks, len(net.hashes) + 1)
    logs = np.where(ranks == len(net.hashes), -np.log(net.n_rare), 0.0)
    for at in range(0, len(ranks), _BATCH):
        rows = at + np.argsort(ranks[at : at + _BATCH], kind="stable")
        logs[rows] += predict(net, around[rows], ranks[rows])
    return logs


def log_likelihoods(net: Network, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and the sum of their log-probabilities."""
    words = cut_words(texts)
    return np.diff(words.offsets), np.bincount(words.text_of_word(), word_log_likelihoods(net, words), len(texts))


def score_documents(docs: DataFrame, net: Network) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood``.

    Null and empty texts have no words, a sum of 0 and a null mean.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n, logs = log_likelihoods(net, part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(logs)], ["doc_id", "n_words", "log_likelihood"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    return texts.mapInArrow(score, "doc_id long, n_words long, log_likelihood double").withColumn(
        "mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    )
