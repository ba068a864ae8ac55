"""Remove passages that an earlier document already holds, word for word.

A window is a run of ``window`` consecutive words of one document. A word is
removed when some window over it also starts in a document with a smaller id.

Windows grow level by level. First only runs of half the length are compared,
and of those only one anchor for each window: the run with the smallest hash
among all that the window holds, so equal windows always have equal anchors.
Only windows whose anchor occurs in several documents are extended to the
full, twice as long, window and compared again; where none survives, nothing
more is read. Counts and minima are taken by aggregations that combine inside
each task, so a passage that a third of all documents hold is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrlens.llm.tables import free_name
from adrlens.llm.words import Words, cut_words, grams, slices


def _running_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Minimum of each run of ``length`` values."""
    size = 1
    while size * 2 <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = length - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window that lies in one text, and its anchor."""
    if len(words.hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    half = (window + 1) // 2
    anchors = _running_minimum(grams(words.hashes, half), window - half + 1)
    text = words.text_of_word()
    starts = np.flatnonzero(text[: len(anchors)] == text[window - 1 :])
    return starts, anchors[starts]


def _versions(words: Words) -> np.ndarray:
    """31 bits per text, to tell apart texts that share an id."""
    sums = np.concatenate([[0], np.cumsum(words.hashes, dtype=np.uint64)]).astype(np.uint64)
    return ((sums[words.offsets[1:]] - sums[words.offsets[:-1]]) >> np.uint64(33)).astype(np.int64)


def _anchor_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = cut_words(part.column("text"))
            starts, anchors = _windows(words, window)
            text = words.text_of_word()[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)[text[new]]
            yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64)), pa.array(ids, pa.int64())], ["anchor", "doc_id"])


def _window_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.filter(batch.column("anchors").is_valid()), "text"):
            words = cut_words(part.column("text"))
            starts, anchors = _windows(words, window)
            repeated = np.unique(pc.list_flatten(part.column("anchors")).to_numpy(zero_copy_only=False)).view(np.uint64)
            starts = starts[np.isin(anchors, repeated)]
            text = words.text_of_word()[starts]
            place = (_versions(words)[text] << 32) | (starts - words.offsets[text])
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)[text]
            whole = grams(words.hashes, window)[starts] if len(starts) else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole.view(np.int64)), pa.array(ids, pa.int64()), pa.array(place)], ["window", "doc_id", "place"]
            )


def _covered(words: Words, places: pa.Array, window: int) -> np.ndarray:
    """Which words lie in a window that starts at one of their text's places."""
    lists = pc.list_value_length(places).fill_null(0).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(lists)), lists)
    code = pc.list_flatten(places).to_numpy(zero_copy_only=False).astype(np.int64)
    own = (code >> 32) == _versions(words)[text]
    starts = words.offsets[text[own]] + (code[own] & 0xFFFFFFFF)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change)[:-1] > 0


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data = np.append(words.data, np.uint8(0))
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts[keep]] += 1
    inside[words.ends[keep]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    at = np.flatnonzero(keep)
    text = words.text_of_word()[at]
    followed = np.flatnonzero(text[1:] == text[:-1]) if len(at) else at
    space = words.ends[at[followed]]  # a word that another one of its text follows has a separator behind it
    data[space], inside[space] = 0x20, True
    ends = np.zeros(len(words.offsets), np.int64)
    lengths = np.zeros(len(words.offsets) - 1, np.int64)
    np.add.at(lengths, text, words.ends[at] - words.starts[at])
    np.add.at(lengths, text[followed], 1)
    np.cumsum(lengths, out=ends[1:])
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data[inside])))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` added (or replaced).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns pass through.
    Null and empty texts have no words and an empty ``kept_text``. A text
    shorter than a window loses nothing. A row without an id loses nothing
    and counts as nobody's earlier document. Rows that share an id are no
    earlier documents of each other; each is judged by its own text.
    """
    if window < 2:
        raise ValueError("a window has two words at least")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where("doc_id IS NOT NULL")
    anchors = known.mapInArrow(lambda b: _anchor_rows(b, window), "anchor long, doc_id long")
    repeated = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    in_doc = anchors.join(repeated.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))

    # A left join, like the last one, so that both read the same shuffled texts.
    windows = texts.join(in_doc, "doc_id", "left").mapInArrow(lambda b: _window_rows(b, window), "window long, doc_id long, place long")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    places = free_name(docs, "places")
    removed = (
        windows.join(first.select("window", "first"), "window")
        .where("doc_id > first")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias(places))
    )

    added = ["n_words", "n_removed", "kept_text"]
    kept = [f for f in docs.schema.fields if f.name not in added]
    schema = T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    names = [f.name for f in kept]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = cut_words(part.column("text"))
                gone = _covered(words, part.column(places), window)
                counts = np.concatenate([[0], np.cumsum(gone)])
                columns = [part.column(n) for n in names]
                columns += [pa.array(np.diff(words.offsets)), pa.array(np.diff(counts[words.offsets])), join_words(words, ~gone).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names + added)

    return docs.select(*names).join(removed, "doc_id", "left").select(*names, places).mapInArrow(cut, schema)
