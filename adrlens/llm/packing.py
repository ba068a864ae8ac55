"""Pack tokenised documents into training sequences of a fixed length.

Packing is online best-fit in bounded space: every piece goes into the fullest
open sequence that has room for it, and only a fixed number of sequences is
open at a time. The open ones are kept by their free space, with one bit of an
integer for each amount that occurs, so the best fit is the lowest bit from the
piece's length on. When no sequence has room and no more may be open, the
fullest one closes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrlens.llm.tables import free_name
from adrlens.llm.words import slices
from adrlens.session import stored

LENGTH = 2048
OPEN_SEQUENCES = 4096
#: Tokens packed by one task; only the sequences open at its end may stay part empty.
GROUP_TOKENS = 1 << 25
#: Different words whose ids a worker remembers.
KNOWN_WORDS = 1 << 19

_LOWERING = ["NFC", "Replace", "Lowercase"]
#: Characters from U+0300 on may need composing; "<|" may open a special token, which is case-sensitive.
_NOT_PLAIN = re.compile("[^\u0000-\u02ff]|<\\|").search


class WordTokens:
    """Token ids of whole texts, with every different word worked out once.

    This holds for tokenizers that never join characters across white space.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        steps = (parts["normalizer"] or {}).get("normalizers", [])
        #: Does the same to words that are in lower case already, in about half the time.
        self.for_lower = Tokenizer.from_str(json.dumps(parts | {"normalizer": None})) if [s["type"] for s in steps] == _LOWERING else None
        self.place: dict[str, int] = {}
        self.ids, self.at, self.uses = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep the words used more than once since the last time, and count anew."""
        keep = self.uses > 1
        sizes = np.diff(self.at)
        self.ids, self.at = self.ids[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])])
        self.place = dict(zip((w for w, k in zip(self.place, keep.tolist()) if k), range(len(sizes))))
        self.uses = np.zeros(len(self.place), np.int64)

    def _encode(self, words: list[str]) -> list[list[int]]:
        def ids(tokenizer, some: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]

        if not self.for_lower:
            return ids(self.tokenizer, words)
        special = [i for i, w in enumerate(words) if _NOT_PLAIN(w)]
        found = ids(self.for_lower, [w.lower() for w in words])
        for i, own in zip(special, ids(self.tokenizer, [words[i] for i in special])):
            found[i] = own
        return found

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the ids of each of these different words are."""
        if len(self.place) > KNOWN_WORDS:
            self._forget_rare()
        new = [w for w in words if w not in self.place]
        if new:
            found = self._encode(new)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            self.at = np.concatenate([self.at, self.at[-1] + np.cumsum([len(f) for f in found])])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        places = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        self.uses[places] += 1
        return places

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end_id`` after each, and where each text's begin; null is empty."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        words = pc.list_flatten(lists).dictionary_encode()
        places = np.append(self._places(words.dictionary.to_numpy(zero_copy_only=False).tolist()), len(self.place))  # the last one is the end id
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        word = places[np.insert(words.indices.to_numpy(), ends, -1)]
        known = np.concatenate([self.at, [self.at[-1] + 1]]) * 4
        table = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(known) - 1, [None, pa.py_buffer(known), pa.py_buffer(np.append(self.ids, np.uint32(end_id)))])
        _, offsets, data = table.take(pa.array(word)).buffers()
        starts = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])] // 4
        return np.frombuffer(data, "<u4", starts[-1]), starts


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> WordTokens:
    """Kept between the tasks of a worker, with the words it has seen."""
    return WordTokens(definition)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """Every document's token ids, closed by ``end_id`` and cut where they exceed ``length``.

    ``tokenizer`` is the path of a tokenizer's JSON file, read on the driver,
    whose pre-tokenizer splits at white space. ``docs`` needs ``doc_id`` and
    ``text``. One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length`` and ``ids`` (unsigned 32-bit
    little-endian numbers in a row). A null or empty text is the end id alone.
    Rows that repeat a doc_id, or have none, are documents of their own.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(definition)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, at = tokens.encode(part.column("text"), end_id)
                sizes = np.diff(at)
                pieces = -(-sizes // length)
                text = np.repeat(np.arange(len(part)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                ends = np.minimum(at[text] + start + length, at[text + 1])
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(np.concatenate([[0], ends]) * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), pa.array(piece, pa.int32()), pa.array(start), pa.array(ends - at[text] - start), data.cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: Sequence[int], capacity: int, open_bins: int) -> tuple[list[int], list[int]]:
    """The bin of each length, in the given order, and its offset there; lengths are from 1 to ``capacity``."""
    free, with_free = 0, [[] for _ in range(capacity + 1)]
    bins, offsets, n_bins, n_open = [], [], 0, 0
    for length in lengths:
        fits = free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            own = with_free[space].pop()
            if not with_free[space]:
                free ^= 1 << space
        else:
            if n_open == open_bins:
                fullest = (free & -free).bit_length() - 1
                with_free[fullest].pop()
                if not with_free[fullest]:
                    free ^= 1 << fullest
                n_open -= 1
            space, own = capacity, n_bins
            n_bins += 1
            n_open += 1
        bins.append(own)
        offsets.append(capacity - space)
        space -= length
        if space:
            with_free[space].append(own)
            free |= 1 << space
        else:
            n_open -= 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, length: int = LENGTH, open_sequences: int = OPEN_SEQUENCES, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added (or replaced): where each one goes.

    ``pieces`` has a ``length`` column of whole numbers from 1 to ``length``;
    any other length, or none, is an error. Sequences are filled from offset 0
    without gaps. The pieces are dealt at random to tasks that pack about
    ``group_tokens`` each, whatever ids or copies they hold. Within a task they
    come in runs of ``open_sequences``, the longest of a run first, since short
    ones fill the gaps that long ones leave.
    """
    added = ["sequence_id", "offset"]
    kept = stored(pieces.drop(*added), "pieces")  # cut and tokenised once, and dealt alike when a task is run again
    tokens = kept.agg(F.sum("length")).first()[0] or 0
    names, group, order = kept.columns, free_name(kept, "group"), free_name(kept, "order")
    schema = T.StructType([*kept.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(order)
        lengths = rows.column("length").to_numpy()
        if rows.column("length").null_count or lengths.min() < 1 or lengths.max() > length:
            raise ValueError(f"lengths must be from 1 to {length}")
        turn = np.lexsort((-lengths, np.arange(len(lengths)) // open_sequences))
        bins, offsets = best_fit(lengths[turn].tolist(), length, open_sequences)
        rows = rows.take(pa.array(turn))
        ids = (rows.column(group)[0].as_py() << 32) + np.array(bins, np.int64)
        return rows.select(names).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets, pa.int64()))

    dealt = kept.withColumn(order, F.xxhash64(F.monotonically_increasing_id())).withColumn(group, F.pmod(order, F.lit(1 + tokens // group_tokens)))
    return dealt.groupBy(group).applyInArrow(pack, schema)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence: ``sequence_id`` and ``ids``, for pieces that ``pack_pieces`` placed."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(bytearray()), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"))
