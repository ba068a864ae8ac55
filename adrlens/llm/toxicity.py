"""Score texts for toxicity from their words, word pairs and word pairs with a gap."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrlens.llm.linear import BITS, LinearModel, fit_linear, per_text, with_score
from adrlens.llm.words import Words, mix

#: About so many labelled documents are learned from at most.
MOST_EXAMPLES = 20_000


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words, adjacent pairs and pairs around one word a text has, hashed; a repeated one counts once."""
    text, h = words.text_of_word(), words.hashes
    texts, ids = [text], [mix(h)]
    for gap in (1, 2):
        same = text[:-gap] == text[gap:] if len(h) > gap else np.zeros(0, bool)
        texts.append(text[:-gap][same] if len(same) else text[:0])
        ids.append(mix(h[:-gap][same] * np.uint64(2 * gap + 1) + h[gap:][same]) if len(same) else h[:0])
    text, ids, _ = per_text(np.concatenate(texts), np.concatenate(ids) >> np.uint64(64 - BITS))
    return text, ids, np.ones(len(ids))


def _plain(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.regexp_replace(F.lower("text"), r"[.,;:!?\"()]+(?=\s|$)", "").alias("text"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> LinearModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Where more than ``most_examples`` are marked, about that many are taken
    by a hash of their id. Null labels, ids and texts are left out; a document
    marked both ways counts as toxic.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    share = min(1.0, most_examples / max(1, known.count()))
    taken = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    target = taken.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("target"))
    # At most about most_examples ids, so the texts need not be shuffled to them.
    examples = _plain(docs.where("text IS NOT NULL")).join(F.broadcast(target), "doc_id")
    return fit_linear(examples, word_features, rate=1.0, l1=5.0)


def score_toxicity(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``score``, from 0 to 1; null and empty texts get the share of toxic examples."""
    return with_score(_plain(docs), model, "score").select("doc_id", "score")
