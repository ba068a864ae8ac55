"""Groups of documents that are edits of one another, found by order min-hash.

A text's k-mers are its runs of five words, each labelled with how often the
text held it before. A sketch takes the two smallest of them under a
pseudorandom order and joins them in the order in which the text has them, so
it depends on what the text says and on the sequence in which it says it.
Texts that share a sketch are candidates, and those with at most one edit in
five words belong together, as an alignment word by word shows. There are as
many sketches as it takes to find texts that far apart.

Alignments are made in rounds, and each round leaves out what the ones before
have joined. So a group costs about as many of them as it has texts, however
many of its pairs share a sketch.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrlens.llm.edits import banded_distance
from adrlens.llm.words import Words, cut_words, grams, mix, slices
from adrlens.operators.components import components
from adrlens.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: The chance that two texts at the threshold are compared.
FOUND = 0.97

_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
_CACHED = 1 << 14
#: Texts of one sketch that meet at once; more are compared block by block.
BLOCK = 1000
#: Bins that words are counted in, and how many of them count as one at first.
BINS, FOLD = 2048, 8


def labelled_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' runs of ``length`` words, each with its occurrence number mixed in, and where each text's begin.

    A shorter text that has words counts as one run.
    """
    n = np.diff(words.offsets)
    runs = np.where(n == 0, 0, np.maximum(n - length + 1, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(n)), runs)
    first = words.offsets[text] + np.arange(len(text)) - at[text]
    hashes = np.concatenate([words.hashes, np.zeros(length, np.uint64)])
    values = grams(hashes, length)[first]
    for i in np.flatnonzero((n > 0) & (n < length)):
        values[at[i]] = grams(words.hashes[words.offsets[i] : words.offsets[i + 1]], int(n[i]))[0]
    order = np.argsort(mix(values ^ mix(text.astype(np.uint64))), kind="stable")
    by_value, by_text = values[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (by_value[1:] != by_value[:-1]) | (by_text[1:] != by_text[:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    seen = np.empty(len(order), np.uint64)
    seen[order] = (np.arange(len(order)) - start).astype(np.uint64)
    return mix(values + seen * np.uint64(0xD6E8FEB86659FD93)), at


def sketches_needed(similarity: float, shingle_words: int, found: float = FOUND) -> int:
    """How many sketches let two texts share one with probability ``found`` when edits to 1 - ``similarity`` of the words lie between them.

    A shingle outlives edits at random places when none of its words is hit.
    The share of all shingles that both texts have is then also the chance
    that either of a sketch's two comes from both.
    """
    kept = similarity**shingle_words
    shared = (kept / (2 - kept)) ** 2
    return 1 if shared >= found else ceil(log(1 - found) / log(1 - shared))


def order_sketches(words: Words, length: int, sketches: int) -> np.ndarray:
    """For each text with words, a row of sketches; other texts have zeros."""
    shingles, at = labelled_shingles(words, length)
    out = np.zeros((len(at) - 1, sketches), np.uint64)
    has = np.flatnonzero(np.diff(at))
    orders = mix(np.arange(1, sketches + 1, dtype=np.uint64))
    first = 0
    while first < len(has):  # a few texts at a time, so that their shingles stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(at[has + 1], at[has[first]] + _CACHED, "right")))
        rows = has[first:last]
        low = at[rows[0]]
        own, begins = shingles[low : at[rows[-1] + 1]], at[rows] - low
        # The low bits of a rank hold the shingle's place, so the smallest rank also says where it is.
        bits = np.uint64((1 << len(own).bit_length()) - 1)
        place = np.arange(len(own), dtype=np.uint64)
        for k in range(sketches):
            rank = mix(own ^ orders[k]) & ~bits | place
            p = np.minimum.reduceat(rank, begins) & bits
            rank[p] = _LAST
            q = np.minimum.reduceat(rank, begins) & bits
            q = np.where(q == bits, p, q)  # a text's only shingle stands for both
            out[rows, k] = mix(own[np.minimum(p, q)] * np.uint64(3) + mix(own[np.maximum(p, q)]) + np.uint64(k))
        first = last
    return out


def word_profiles(words: Words) -> np.ndarray:
    """For each text, how many of its words fall into each bin, up to 255."""
    at = words.text_of_word() * BINS + (words.hashes % np.uint64(BINS)).astype(np.int64)
    return np.minimum(np.bincount(at, minlength=(len(words.offsets) - 1) * BINS), 255).astype(np.uint8).reshape(-1, BINS)


def _sketch_rows(batches: Iterator[pa.RecordBatch], length: int, sketches: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = cut_words(part.column("text"), plain=True)
            found = order_sketches(words, length, sketches)
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, sketches, dtype=np.int32), found.view(np.int64).ravel())
            profiles = pa.array([zlib.compress(p.tobytes(), 1) for p in word_profiles(words)], pa.binary())
            marks = pa.array([m.tobytes() for m in found.astype(np.uint32)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), lists, pa.array(np.diff(words.offsets), pa.int64()), profiles, marks],
                ["doc_id", "sketches", "n_words", "profile", "marks"],
            )


def _possible_pairs(group: pa.Table, similarity: float) -> pa.Table:
    """Pairs between two blocks of a sketch's texts (or within its only block) that are not joined yet and may be alike.

    Each word that one text has more often than the other takes an edit, and
    the bins show no more such words than there are, so no pair is missed. A
    pair that shares several sketches is looked at in the first one.
    """
    ids, joined, n, side = (group.column(c).to_numpy() for c in ("doc_id", "joined", "n_words", "side"))
    profiles = np.frombuffer(b"".join(map(zlib.decompress, group.column("profile").to_pylist())), np.uint8).reshape(-1, BINS)
    marks = np.frombuffer(b"".join(group.column("marks").to_pylist()), np.uint32).reshape(len(ids), -1)
    marks = marks[:, : np.flatnonzero((marks == np.uint32(group.column("sketch")[0].as_py() & 0xFFFFFFFF)).all(axis=0))[0]]
    coarse = profiles.reshape(len(ids), -1, FOLD).sum(axis=2, dtype=np.float32)
    sizes, ones = coarse.sum(axis=1), np.ones(BINS // FOLD, np.float32)
    same = group.column("i")[0].as_py() == group.column("j")[0].as_py()
    right, found = np.flatnonzero(side == 1), [(np.zeros(0, np.int64),) * 3]
    for x in range(len(ids)) if same else np.flatnonzero(side == 0):
        others = np.arange(x + 1, len(ids)) if same else right
        limit = (1 - similarity) * np.maximum(n[others], n[x]) + 1e-9
        near = (joined[others] != joined[x]) & (np.abs(n[others] - n[x]) <= limit)
        others, limit = others[near], limit[near]
        near = ~(marks[others] == marks[x]).any(axis=1)
        others, limit = others[near], limit[near]
        near = np.maximum(coarse[others], coarse[x]) @ ones - np.minimum(sizes[others], sizes[x]) <= limit
        others, limit = others[near], limit[near]
        edits = np.maximum(profiles[others], profiles[x]).sum(axis=1, dtype=np.int64) - np.minimum(sizes[others], sizes[x]).astype(np.int64)
        possible = np.flatnonzero(edits <= limit)
        found.append((np.full(len(possible), ids[x]), ids[others[possible]], edits[possible]))
    return pa.table([np.concatenate(c) for c in zip(*found)], ["doc_id", "other", "edits"])


def _alike_rows(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_a", 1 << 20):
            a, b = (cut_words(part.column(c), plain=True) for c in ("text_a", "text_b"))
            keep = []
            for i in range(len(part)):
                x, y = (w.hashes[w.offsets[i] : w.offsets[i + 1]].tolist() for w in (a, b))
                limit = int((1 - similarity) * max(len(x), len(y)) + 1e-9)
                keep.append(banded_distance(x, y, limit) <= limit)
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs whose texts are alike."""
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(lambda b: _alike_rows(b, similarity), "a long, b long")
    )


def _ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _still_apart(pairs: DataFrame, joined: DataFrame, a: str, b: str) -> DataFrame:
    """The pairs that are not in one group yet."""
    of_a, of_b = joined.select(F.col("id").alias(a), F.col("component_id").alias("at_a")), joined.select(F.col("id").alias(b), F.col("component_id").alias("at_b"))
    return pairs.join(of_a, a, "left").join(of_b, b, "left").where(F.coalesce("at_a", a) != F.coalesce("at_b", b))


def _join_alike(joined: DataFrame, pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The groups after those of the pairs whose texts are alike have been joined.

    Only groups that such a pair connects are looked at again, not their members.
    """
    pairs = stored(pairs, "pairs")
    of_pairs = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id", "left_semi")
    alike = _still_apart(_alike(pairs, stored(of_pairs, "texts"), similarity), joined, "a", "b")
    moved = stored(components(alike.select(F.coalesce("at_a", "a").alias("a"), F.coalesce("at_b", "b").alias("b"))), "moved")
    before = joined.join(moved.select(F.col("id").alias("component_id"), F.col("component_id").alias("into")), "component_id", "left")
    new = moved.join(joined, "id", "left_anti")
    return stored(before.select("id", F.coalesce("into", "component_id").alias("component_id")).union(new), "joined")


def _apart_in_sketches(shared: DataFrame, joined: DataFrame, profiles: DataFrame, similarity: float) -> DataFrame:
    """The pairs of texts in different groups that share a sketch and may be alike, with the fewest edits that lie between them."""
    members = shared.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", "sketch", F.coalesce("component_id", "doc_id").alias("joined")).distinct()
    apart = members.groupBy("sketch").agg(F.count("*").alias("n"), F.min("joined").alias("low"), F.max("joined").alias("high")).where("low <> high")
    dealt = (
        members.join(apart.select("sketch", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "sketch")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "joined", "sketch", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    )
    return dealt.join(profiles, "doc_id").groupBy("sketch", "i", "j").applyInArrow(lambda g: _possible_pairs(g, similarity), "doc_id long, other long, edits long")


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS, sketches: int | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``group_id``, the smallest doc_id of its group.

    Two texts belong together when edits to at most 1 - ``similarity`` of the
    longer one's words turn one into the other, ignoring case and punctuation
    at the end of words; groups join what such links connect. Exact copies are
    one text from the start. Each text is first aligned with one other, the
    centre that it shares most sketches with, then with the centres of its
    other sketches unless it is in their group by then. Wherever a sketch still
    has texts of different groups, counts of their words show which may be
    alike, and each text is aligned with the nearest of these, then with those
    that are not in its group by then. So texts that share a sketch are never
    left unlinked when they are alike.

    ``sketches`` is by default the number that gives texts as far apart as
    ``similarity`` allows one in common with a probability of 0.97; closer ones
    are found more surely. In a text of under 20 words a single edit may leave
    too few shingles to find it by.

    Texts without words are copies when they are the same string. A null text
    is in a group of its own. A null doc_id has a null group. Rows that
    repeat a doc_id are one document: their groups are joined.
    """
    sketches = sketches or sketches_needed(similarity, shingle_words)
    lower = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    known = lower.where("doc_id IS NOT NULL AND text IS NOT NULL")
    digests = known.select("doc_id", F.unhex(F.md5("text")).alias("digest"))
    # The smallest id of each text stands for all of its copies, which take no part in what follows.
    firsts = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first")), "firsts")
    homes = stored(digests.join(firsts, "digest").groupBy("doc_id").agg(F.min("first").alias("home"), F.collect_set("first").alias("firsts")), "homes")
    same_id = homes.where(F.size("firsts") > 1).select(F.col("home").alias("a"), F.explode("firsts").alias("b"))
    one_each = known.withColumn("digest", F.unhex(F.md5("text"))).join(firsts.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    sketched = stored(
        one_each.select("doc_id", "text").mapInArrow(
            lambda b: _sketch_rows(b, shingle_words, sketches), "doc_id long, sketches array<long>, n_words long, profile binary, marks binary"
        ),
        "sketches",
    )
    # Dealt out by sketch once, for the counts as well as for the join with them; so both read the same columns.
    places = sketched.select("doc_id", F.explode("sketches").alias("sketch")).where("sketch <> 0").repartition("sketch")
    counts = places.groupBy("sketch").agg(F.count("doc_id").alias("n")).where("n > 1")
    shared = stored(places.join(counts, "sketch"), "shared")
    # Only these texts are ever aligned.
    texts = stored(known.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")
    # The text of a sketch that shares most sketches with others is its centre: the one that the others are edits of.
    ranked = shared.join(shared.groupBy("doc_id").agg(F.sum("n").alias("links")), "doc_id")
    centres = ranked.groupBy("sketch").agg(F.max(F.struct("links", (-F.col("doc_id")).alias("id"))).alias("most")).select("sketch", (-F.col("most.id")).alias("centre"))
    near = stored(shared.join(centres, "sketch").where("doc_id <> centre").groupBy("doc_id", "centre").agg(F.count("*").alias("sketches")), "near")
    nearest = near.groupBy("doc_id").agg(F.max(F.struct("sketches", (-F.col("centre")).alias("id"))).alias("most")).select("doc_id", (-F.col("most.id")).alias("centre"))
    tried = _ordered(nearest, "doc_id", "centre")
    joined = _join_alike(stored(components(same_id), "joined"), tried, texts, similarity)
    # Texts that this leaves apart from the centre of another of their sketches are compared with that too.
    left = _ordered(_still_apart(near, joined, "doc_id", "centre"), "doc_id", "centre").subtract(tried)
    joined = _join_alike(joined, left, texts, similarity)
    # Then each text with those that seem nearest to it among all that share a sketch: first with one, then with the others.
    profiles = sketched.select("doc_id", "n_words", "profile", "marks").dropDuplicates(["doc_id"])
    possible = stored(_apart_in_sketches(shared, joined, profiles, similarity), "possible")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("edits", "other"))
    first = _ordered(possible.withColumn("place", place).where("place = 1"), "doc_id", "other")
    joined = _join_alike(joined, first, texts, similarity)
    rest = _ordered(_still_apart(possible, joined, "doc_id", "other"), "doc_id", "other").subtract(first)
    joined = _join_alike(joined, rest, texts, similarity)
    groups = homes.select("doc_id", "home").join(joined.withColumnRenamed("id", "home"), "home", "left").select("doc_id", F.coalesce("component_id", "home").alias("group"))
    return lower.select("doc_id").join(groups, "doc_id", "left").select("doc_id", F.coalesce("group", "doc_id").alias("group_id"))
