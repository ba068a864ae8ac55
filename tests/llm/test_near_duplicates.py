import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adrlens.llm import near_duplicates
from adrlens.llm.edits import banded_distance, closest_passage
from adrlens.llm.near_duplicates import near_duplicate_groups, order_sketches
from adrlens.llm.words import cut_words
from adrlens.operators.components import components


def table(a, b, free_start=False):
    """The plain alignment table's last row."""
    row = [0 if free_start else j for j in range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row


words = st.lists(st.integers(0, 3), max_size=14)


@settings(max_examples=600, deadline=None)
@given(words, words, st.integers(0, 15))
def test_distances_equal_the_plain_table(a, b, limit):
    assert banded_distance(a, b, limit) == min(table(a, b)[-1], limit + 1)
    if a:
        row = table(a, b, free_start=True)
        assert closest_passage(a, b) == (min(row), row.index(min(row)))


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(50, 50), (None, 3), (61, 60), (60, 61), (60, 61)]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 40)} | {60: 60, 61: 60}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_sketches_depend_on_the_order_of_what_is_said():
    halves = ["one two three four five six seven eight nine ten", "red orange yellow green blue violet brown black grey white"]
    found = order_sketches(cut_words(pa.array([" ".join(halves), " ".join(halves[::-1]), " ".join(halves), "", "short"])), 5, 64)
    assert (found[0] == found[2]).all() and 0 < np.mean(found[0] == found[1]) < 0.7
    assert not found[3].any() and found[4].all()


def test_groups_equal_brute_force(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    rows, number = [], 0
    for family in range(12):
        text = [draw.choice(vocabulary) for _ in range(draw.choice([12, 60, 200]))]
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(text)
            for _ in range(draw.randrange(len(text) // 40 + 1)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows.append((number * 7 % 101, " ".join(copy)))
            number += 1
    rows += [(900, None), (901, None), (902, ""), (903, ""), (904, " "), (905, "One, two"), (906, "one two."), (907, rows[0][1]), (907, rows[0][1]), (None, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, group_id string").repartition(4)
    got = sorted(((r.doc_id, r.group_id) for r in near_duplicate_groups(docs).collect()), key=str)

    texts = {i: [w.strip(".,").lower() for w in (t or "").split()] for i, t in rows if i is not None}
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            a, b = texts[i], texts[j]
            alike = dict(rows)[i] == dict(rows)[j] and dict(rows)[i] is not None or (a and b and table(a, b)[-1] <= 0.2 * max(len(a), len(b)))
            if alike and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert got == sorted(((i, group.get(i)) for i, _ in rows), key=str)
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_edits_of_one_text_are_joined_through_it(spark):
    """The copies differ from the original in an eighth of their words, and from one another in too many to be alike."""
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(5000)]
    rows = []
    for family in range(10):
        text = [draw.choice(vocabulary) for _ in range(300)]
        for member in range(40):
            copy = list(text)
            for place in draw.sample(range(300), 0 if member == 20 else 36):
                copy[place] = draw.choice(vocabulary)
            rows.append((family * 40 + member, " ".join(copy)))
    group = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    with_original = sum(group[i] == group[i // 40 * 40 + 20] for i in group)
    assert with_original >= 0.9 * len(rows)
    assert all(i // 40 == g // 40 for i, g in group.items())


def edited(draw, text, edits, vocabulary):
    copy = list(text)
    for place in draw.sample(range(len(text)), edits):
        copy[place] = draw.choice(vocabulary)
    return copy


def test_texts_as_far_apart_as_allowed_are_found(spark):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(5000)]
    rows = []
    for pair in range(300):
        text = [draw.choice(vocabulary) for _ in range(300)]
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join(edited(draw, text, 60, vocabulary)))]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.group_id in (r.doc_id, r.doc_id - 1) for r in groups)
    assert sum(r.group_id < r.doc_id for r in groups) >= 0.93 * 300


def test_copies_among_forms_of_one_template_are_found(spark, monkeypatch):
    """Every form shares most sketches with forms that it is not alike, which are more than one block holds."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(5000)]
    template = [draw.choice(vocabulary) for _ in range(225)]
    rows = []
    for form in range(150):
        text = template + [draw.choice(vocabulary) for _ in range(75)]
        rows += [(2 * form, " ".join(text)), (2 * form + 1, " ".join(edited(draw, text, 36, vocabulary)))]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: i // 2 * 2 for i in range(300)}


def alignments(spark, monkeypatch, rows):
    """The groups, and how many pairs of texts were aligned to find them."""
    pairs, alike = [], near_duplicates._alike
    with monkeypatch.context() as patched:
        patched.setattr(near_duplicates, "_alike", lambda p, *rest: pairs.append(p.count()) or alike(p, *rest))
        groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    return {r.doc_id: r.group_id for r in groups}, sum(pairs)


def test_alignments_grow_with_the_texts_of_a_group(spark, monkeypatch):
    """Edits of a text that is not there itself, and one text that few others are alike."""
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(5000)]
    text = [draw.choice(vocabulary) for _ in range(300)]
    rows = [(i, " ".join(edited(draw, text, 30 if i else 55, vocabulary))) for i in range(800)]
    _, half = alignments(spark, monkeypatch, rows[:400])
    groups, whole = alignments(spark, monkeypatch, rows)
    assert whole < 2.6 * half and whole < 12 * len(rows)
    assert set(groups.values()) == {0} or set(groups.values()) == {0, 1}


def test_short_texts_with_an_edit_are_found(spark):
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(5000)]
    rows = []
    for pair in range(400):
        text = [draw.choice(vocabulary) for _ in range(12 + pair % 8)]
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join(edited(draw, text, 1, vocabulary)))]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.group_id < r.doc_id for r in groups) >= 0.95 * 400


def test_following_moves_costs_little_more_than_one_row_an_id(spark, monkeypatch):
    from adrlens.operators import components as module

    followed, stored = [], module.stored
    monkeypatch.setattr(module, "stored", lambda df, label: followed.append(df.count() if label == "places" else 0) or stored(df, label))
    found = components(spark.range(2000).selectExpr("id AS a", "id + 1 AS b")).collect()
    assert {r.id: r.component_id for r in found} == dict.fromkeys(range(2001), 0)
    assert sum(followed) < 4 * 2000


def test_copies_of_a_text_are_sketched_once_and_share_its_group(spark, monkeypatch):
    sketched, stored = [], near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df, label: sketched.append(df.count() if label == "sketches" else 0) or stored(df, label))
    text = " ".join(f"w{i}" for i in range(60))
    # Document 7 comes with two texts, so the copies of both belong together.
    rows = [(i, text) for i in range(10, 60)] + [(i, "another text " * 10) for i in range(5, 9)] + [(7, text), (99, text + " more")]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in groups) == sorted(i for i, _ in rows) and {r.group_id for r in groups} == {5}
    assert sum(sketched) == 3
