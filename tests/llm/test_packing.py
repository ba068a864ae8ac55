import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from adrlens.llm.packing import best_fit, pack_pieces, packed_sequences, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made up for the test: accents to compose, contractions, special tokens as text, odd spaces.
TEXTS = ["", None, "   ", "Don't STOP, it's 42!", "étude ÉTUDE ΟΣ İx", "a<|endoftext|>b <|ENDOFTEXT|>", "x y\u0085z\x1cq", "same text", "same text", "word " * 700]


def slow_best_fit(lengths, capacity, open_bins):
    """The same rule with a list of open bins: the best fit, and the fullest closes."""
    free, n, out = {}, 0, []
    for length in lengths:
        room = [space for space in free.values() if space >= length]
        if room:
            own = max(b for b in free if free[b] == min(room))
        else:
            if len(free) == open_bins:
                del free[max(b for b in free if free[b] == min(free.values()))]
            own, n = n, n + 1
            free[own] = capacity
        out.append(capacity - free[own])
        free[own] -= length
        if not free[own]:
            del free[own]
    return n, out


def test_best_fit_follows_the_rule():
    draw = np.random.default_rng(3)
    for open_bins in (1, 3, 50):
        lengths = draw.integers(1, 33, 400).tolist()
        bins, offsets = best_fit(lengths, 32, open_bins)
        n, expected = slow_best_fit(lengths, 32, open_bins)
        assert max(bins) + 1 == n and offsets == expected


def test_pieces_hold_the_tokenizers_ids(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "clash"), (3, "same id", "clash")]
    pieces = token_pieces(spark.createDataFrame(rows, "doc_id long, text string, piece string"), TOKENIZER, length=256).collect()
    tokenizer, found = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (str(p.doc_id), p.piece)):
        assert p.length == len(p.ids) // 4 <= 256 and p.start == 256 * p.piece
        found[p.doc_id].append(np.frombuffer(p.ids, "<u4").tolist())
    for i, text in enumerate(TEXTS):
        if i != 3:
            assert sum(found[i], []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert len(found[3]) == 2 and len(found[None]) == 1


@pytest.mark.parametrize("group_tokens", [1 << 25, 3000])
def test_sequences_round_trip_without_gaps(spark, group_tokens):
    texts = [(i, f"text {i} " + "wort " * (i * 37 % 300)) for i in range(300)] + [(-1, "one copy of many")] * 150
    pieces = token_pieces(spark.createDataFrame(texts, "doc_id long, text string"), TOKENIZER, length=256)
    packed = pack_pieces(pieces, length=256, group_tokens=group_tokens).cache()
    whole = {r.sequence_id: r.ids for r in packed_sequences(packed).collect()}
    by_sequence = defaultdict(list)
    for r in packed.collect():
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    if group_tokens > 3000:
        tokens = sum(len(s) // 4 for s in whole.values())
        assert len(whole) <= 1.01 * tokens / 256 + 1


def test_empty_table_and_bad_lengths(spark):
    none = token_pieces(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER)
    assert pack_pieces(none).count() == 0
    with pytest.raises(Exception, match="lengths must be"):
        pack_pieces(spark.createDataFrame([(2049,)], "length long")).collect()
