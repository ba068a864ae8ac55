"""Weekly alerts, level shifts, probable duplicates, syndromes, periodic tables, case signals and silences, against brute force or by hand."""

import datetime
import itertools
import math
import random
from collections import Counter

from adrlens.operators.cases import case_level_signals
from adrlens.operators.linkage import probable_duplicate_reports
from adrlens.operators.periodic import periodic_safety_tables
from adrlens.operators.terms import frequent_sets, reaction_syndromes

COLUMNS = {
    "report_id": "string", "receive_date": "string", "suspect_drug": "string", "primary_reaction": "string", "manufacturer": "string",
    "country": "string", "serious": "string", "patient_age_years": "double", "patient_sex": "string",
}
DAY = datetime.date


def reports(spark, rows, names):
    names = names.split()
    full = [tuple(dict(zip(names, r)).get(c) for c in COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))


def test_probable_duplicates_match_a_comparison_of_all_rows(spark):
    draw = random.Random(9)
    rows = []
    for i in range(300):
        row = [str(i), f"2024-{draw.randrange(1, 13):02}-{draw.randrange(1, 28):02}", f"Drug{int(draw.random() ** 2 * 30)}", f"Event{draw.randrange(15)}", draw.choice(["US", "FR", "DE"]), float(draw.randrange(90)), draw.choice("FM")]
        rows.append(tuple(None if draw.random() < 0.1 else v for v in row))
        if i % 6 == 0:  # the same case once more, with one field changed or missing
            row[0], row[draw.randrange(1, 7)] = f"again{i}", None
            rows.append(tuple(row))
            rows.append((f"third{i}", *row[1:5], 99.0, row[6]))
    rows += rows[:20]
    got = {(r.report_id_a, r.report_id_b): r.chance_matches for r in probable_duplicate_reports(
        reports(spark, rows, "report_id receive_date suspect_drug primary_reaction country patient_age_years patient_sex")).collect()}

    rows = [r for r in rows if r[0] is not None]
    counts = [Counter(r[f] for r in rows if r[f] is not None) for f in range(1, 7)]
    n, want = len({r[0] for r in rows}), {}
    for x, y in itertools.combinations(rows, 2):
        agreeing = [f for f in range(1, 7) if x[f] is not None and x[f] == y[f]]
        differing = sum(None not in (x[f], y[f]) and x[f] != y[f] for f in range(1, 7))
        chance = n * math.prod(counts[f - 1][x[f]] / counts[f - 1].total() for f in agreeing)
        if x[0] != y[0] and differing <= 1 and chance <= 0.01:
            key = (min(x[0], y[0]), max(x[0], y[0]))
            want[key] = min(chance, want.get(key, 1))
    assert set(got) == set(want) and len(want) > 60
    assert all(math.isclose(got[k], want[k]) for k in want)


def test_syndromes_are_all_larger_sets_of_frequent_terms(spark):
    draw = random.Random(2)
    lists = [", ".join(draw.sample("abcdefg", draw.randrange(1, 6))) for _ in range(200)] + ["a,a , b,c,,"] * 20 + ["", None]
    rows = spark.createDataFrame([(t,) for t in lists], "reactions string")
    got = {r.reaction_terms: tuple(r)[1:] for r in reaction_syndromes(rows, 0.05).collect()}
    sets = [{t.strip() for t in x.split(",")} - {""} for x in lists if x is not None]
    want = {}
    for size in range(3, 8):
        for chosen in itertools.combinations("abcdefg", size):
            n = sum(set(chosen) <= s for s in sets)
            if n >= 0.05 * len(sets):
                want[", ".join(chosen)] = (size, n, n / len(sets) / math.prod(sum(t in s for s in sets) / len(sets) for t in chosen))
    assert set(got) == set(want) and len(want) > 5
    assert all(got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2]) for k in want)
    assert reaction_syndromes(rows.limit(0)).collect() == []


def test_frequent_sets_grow_no_further_than_they_are_frequent(spark):
    long_lists = [[f"{i:03d}-{t:02d}" for t in range(60)] for i in range(4)]
    rows = spark.createDataFrame([(t,) for t in [["a", "b", "c"]] * 5 + [["a", "c", "d"]] * 3 + long_lists], "terms array<string>")
    got = {("".join(r["items"]), r.freq) for r in frequent_sets(rows, 5).collect()}
    assert got == {("a", 8), ("b", 5), ("c", 8), ("ab", 5), ("ac", 8), ("bc", 5), ("abc", 5)}


def test_periodic_tables_count_each_report_once_on_every_level(spark):
    rows = [
        ("1", "2023-05-01", "Acme.", "A", "Rash", "No"), ("1", "2024-05-01", "ACME", "A", "Rash", "Yes"), ("1", "2024-05-01", "Acme", "B", "Rash", "No"),
        ("2", "2024-02-01", "Acme", "A", "Rash", None), ("3", "2024-12-31", "Other", "A", "Fall", "yes"), ("4", None, "Other", "A", "Fall", "yes"), (None, "2024-01-01", "Other", "A", "Fall", "yes"),
    ]
    table = reports(spark, rows, "report_id receive_date manufacturer suspect_drug primary_reaction serious")
    assert {tuple(r) for r in periodic_safety_tables(table).collect()} == {
        ("ACME", "A", "RASH", 2, 1, 1, 0), ("ACME", "B", "RASH", 1, 0, 1, 0), ("ACME", "A", None, 2, 1, 1, 0), ("ACME", "B", None, 1, 0, 1, 0),
        ("ACME", None, None, 2, 1, 1, 0), ("OTHER", "A", "FALL", 1, 1, 1, 1), ("OTHER", "A", None, 1, 1, 1, 1), ("OTHER", None, None, 1, 1, 1, 1),
        (None, None, None, 3, 2, 2, 1),
    }
    earlier = periodic_safety_tables(table, DAY(2023, 1, 1), DAY(2023, 12, 31))
    assert {tuple(r) for r in earlier.where("manufacturer IS NULL").collect()} == {(None, None, None, 1, 0, 1, 0)}


def test_case_signals_count_a_case_once(spark):
    columns = "report_id receive_date suspect_drug primary_reaction country patient_age_years patient_sex"
    rows = [(f"{d}{e}{i}", "2024-01-01", d, e, "US", float(i), "F") for d, e, n in [("A", "Rash", 6), ("A", "Fall", 4), ("B", "Rash", 3), ("B", "Fall", 20)] for i in range(n)]
    again = [("copy", *r[1:]) for r in rows[:1]] + [("copy", "2024-02-02", "A", None, None, None, None), ("lacks", "2024-01-01", "A", None, "US", 3.0, "F")]
    got = {(r.drug_name, r.adverse_event): r for r in case_level_signals(reports(spark, rows + again + rows, columns)).collect()}
    pair = got["A", "RASH"]
    assert len(got) == 4 and pair.num_cases == 6
    assert math.isclose(pair.prr, (6 / 10) / (3 / 23)) and math.isclose(pair.prr_lower, pair.prr * math.exp(-1.96 * math.sqrt(1 / 6 - 1 / 10 + 1 / 3 - 1 / 23)))
    alone = case_level_signals(reports(spark, rows[:6], columns)).collect()
    assert [tuple(r) for r in alone] == [("A", "RASH", 6, None, None)]


def test_case_signals_are_counted_without_joining_cases_to_cases(spark):
    columns = "report_id receive_date suspect_drug primary_reaction country patient_age_years patient_sex"
    rows = [(str(i), "2024-01-05", "A", "Rash", "US", 40.0 + i, "F") for i in range(3)]
    rows += [("0", "2024-02-01", "B", None, None, None, None), ("4", "2024-02-01", "B", None, None, None, None)]
    signals = case_level_signals(reports(spark, rows, columns))
    assert [tuple(r)[:3] for r in signals.collect()] == [("A", "RASH", 3)]
    assert "case_id" not in signals._jdf.queryExecution().optimizedPlan().toString()


def test_only_profiles_of_several_reports_are_paired_with_themselves(spark):
    columns = "report_id receive_date suspect_drug primary_reaction country patient_age_years patient_sex"
    rows = [(str(i), f"2024-01-{i + 1:02}", f"Drug{i}", f"Event{i}", "US", 40.0 + i, "F") for i in range(25)]
    pairs = probable_duplicate_reports(reports(spark, [*rows, ("again", *rows[0][1:])], columns), most_chance_matches=1.0)
    assert [tuple(r)[:2] for r in pairs.collect()] == [("0", "again")]
    assert "repeated" in pairs._jdf.queryExecution().optimizedPlan().toString()
