"""Tell prose from junk without labels.

Six rules of thumb each vote on a text or abstain. How often each is right is
not known, but estimated by expectation-maximisation from how often they
agree (Dawid and Skene 1979). The resulting probabilities then train a linear
scorer on the shapes of words, which also judges texts that no rule covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrlens.llm.linear import BITS, LinearModel, fit_linear, per_text, with_score
from adrlens.llm.words import Words, cut_words, mix, slices

#: About so many texts train the scorer at most; the rules' accuracies come from all texts.
MOST_EXAMPLES = 20_000
RULES = 6
BAD, GOOD, ABSTAIN = 0, 1, 2

_UPPER, _LOWER, _DIGIT, _STOP, _SYMBOL = range(5)
#: Kind of each byte; bytes of characters beyond ASCII count as lower-case letters.
_KIND = np.full(256, _LOWER)
_KIND[33:127] = _SYMBOL
_KIND[list(b".,;:?!'\"()-")] = _STOP
_KIND[48:58], _KIND[65:91], _KIND[97:123] = _DIGIT, _UPPER, _LOWER


def _of_each(words: Words, flags: np.ndarray) -> np.ndarray:
    """Share of each text's words that are flagged."""
    sums = np.concatenate([[0.0], np.cumsum(flags)])
    return (sums[words.offsets[1:]] - sums[words.offsets[:-1]]) / np.maximum(np.diff(words.offsets), 1)


def _inside(words: Words, kind: int) -> np.ndarray:
    """How many bytes of a kind each word has."""
    sums = np.concatenate([[0], np.cumsum(_KIND[words.data] == kind)])
    return sums[words.ends] - sums[words.starts]


def _repeats(words: Words) -> np.ndarray:
    """Whether a word equals the one before it in its text."""
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[np.minimum(words.offsets[:-1], max(len(same) - 1, 0))[np.diff(words.offsets) > 0]] = False
    return same


def _last_kinds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Kinds of each word's last byte and of the one before it."""
    return _KIND[words.data[words.ends - 1]], _KIND[words.data[np.maximum(words.ends - 2, words.starts)]]


def votes(words: Words) -> np.ndarray:
    """A row per text, a column per rule: BAD, GOOD or ABSTAIN. Texts without words get no votes."""
    n = np.diff(words.offsets)
    upper, lower = _inside(words, _UPPER), _inside(words, _LOWER)
    last, before = _last_kinds(words)
    marks = (_STOP, _SYMBOL)
    text = words.text_of_word()
    pair = text[1:] == text[:-1]
    different = np.bincount(per_text(text[1:][pair], mix(words.hashes[:-1][pair] * np.uint64(3) + words.hashes[1:][pair]) >> np.uint64(64 - BITS))[0], minlength=len(n))
    shares = [  # what is measured, good below, bad above, least number of words
        (_of_each(words, (upper > 1) & (upper > lower)), 0.1, 0.3, 5),  # shouting
        (_of_each(words, np.isin(last, marks) & np.isin(before, marks) & (words.ends - words.starts > 2)), 0.05, 0.2, 5),  # trailing decoration
        (_of_each(words, _repeats(words)), 0.05, 0.2, 10),  # stutter
        (_of_each(words, upper + lower + _inside(words, _DIGIT) == 0), 0.05, 0.2, 5),  # marks in place of words
        (_of_each(words, _inside(words, _SYMBOL) > 0), 0.05, 0.2, 5),  # symbols
        (1 - different / np.maximum(n - 1, 1), 0.5, 0.7, 30),  # the same phrases over and over
    ]
    return np.stack([np.where(n < least, ABSTAIN, np.where(share < good, GOOD, np.where(share > bad, BAD, ABSTAIN))) for share, good, bad, least in shares], axis=1)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text with each pattern of votes is good.

    patterns: a row of votes each; counts: how many texts voted so.
    Each rule looks for one kind of junk, so the search starts from the belief
    that rules seldom blame prose but miss most junk, and that four texts in
    five are good.
    """
    start, share = {GOOD: 0.98, BAD: 0.4}, 0.8
    right = np.array([[start[BAD]] * patterns.shape[1], [start[GOOD]] * patterns.shape[1]])  # share of each side's texts that a rule votes on rightly
    good = np.zeros(len(patterns))
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + np.where(patterns == GOOD, np.log(right[GOOD] / (1 - right[BAD])), np.where(patterns == BAD, np.log((1 - right[GOOD]) / right[BAD]), 0.0)).sum(axis=1)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        for side, weight in ((GOOD, good * counts), (BAD, (1 - good) * counts)):
            cast = (weight[:, None] * (patterns != ABSTAIN)).sum(axis=0)
            right[side] = np.clip(((weight[:, None] * (patterns == side)).sum(axis=0) + start[side]) / (cast + 1), 0.01, 0.99)
        share = np.clip((good @ counts + 0.8) / (counts.sum() + 1), 0.01, 0.99)
    return good


def shape_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How common each word shape, and each pair of them, is in a text, hashed."""
    last, before = _last_kinds(words)
    upper, lower = _inside(words, _UPPER), _inside(words, _LOWER)
    size = np.minimum(np.log2(words.ends - words.starts).astype(int), 6)
    shape = (((last * 5 + before) * 3 + np.where(upper > lower, 2, upper > 0)) * 7 + size) * 2 + _repeats(words)
    shape, text = shape.astype(np.uint64), words.text_of_word()
    pair = text[1:] == text[:-1]
    ids = np.concatenate([mix(shape + np.uint64(1)), mix(shape[:-1][pair] * np.uint64(1 << 20) + shape[1:][pair] + np.uint64(1 << 40))])
    text, ids, counts = per_text(np.concatenate([text, text[1:][pair]]), ids >> np.uint64(64 - BITS))
    return text, ids, np.sqrt(counts / np.maximum(np.diff(words.offsets), 1)[text])


def _codes(texts: pa.Array) -> np.ndarray:
    return votes(cut_words(texts)) @ 3 ** np.arange(RULES)


def _vote_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            code, n = np.unique(_codes(part.column("text")), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(code, pa.int64()), pa.array(n, pa.int64())], ["code", "n"])


def fit_quality(docs: DataFrame, most_examples: int = MOST_EXAMPLES) -> LinearModel:
    """Estimate the rules' accuracies over all of ``docs`` and train the scorer on the labels they imply.

    Null texts are left out. Where there are more than ``most_examples``
    texts, about that many are taken by a hash of their id and text to train on.
    """
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    # At most 3 ** RULES rows, however many texts there are.
    counted = texts.select("text").mapInArrow(_vote_rows, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas().sort_values("code")
    codes, counts = counted["code"].to_numpy(np.int64), counted["n"].to_numpy(float)
    good = estimate(codes[:, None] // 3 ** np.arange(RULES) % 3, counts)
    share = min(1.0, most_examples / max(1, counts.sum()))
    # Drawn by row, so that copies of one text come in proportion, and rows that repeat id and text come once.
    sample = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000)).distinct()

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.append_column("target", pa.array(good[np.searchsorted(codes, _codes(part.column("text")))]))

    return fit_linear(sample.mapInArrow(labelled, "doc_id long, text string, target double"), shape_features, rate=1.0, l1=0.5)


def score_quality(docs: DataFrame, model: LinearModel, column: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that each text is prose as ``column``.

    Null and empty texts have no words to judge and get the share of good texts.
    """
    return with_score(docs, model, column)
