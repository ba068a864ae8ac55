"""Hand-worked results of the quarterly signals, the screening flag and the spelling audit."""

import math

from adrlens.operators.disproportionality import drug_quarterly_signal_changes, prr_signal_criteria
from adrlens.operators.quality import reaction_term_normalization_audit


def _reports(spark, entries):
    rows = [(str(i), *values) for i, (copies, values) in enumerate(entries) for _ in range(copies)]
    return spark.createDataFrame(rows, "report_id string, receive_date string, suspect_drug string, primary_reaction string")


def test_a_signal_is_dated_by_its_first_quarter(spark):
    got = drug_quarterly_signal_changes(_reports(spark, [
        (2, ("2024-01-05", "A", "Rash")), (8, ("20240210", "B", "Fever")), (2, ("2024-03-31", "B", "Rash")),
        (30, ("01/04/2024", "A", "Rash")), (10, ("2024-05-01", "A", "Fever")), (10, ("2024-06-30", "B", "Rash")), (90, ("2024-06-30", "B", "Fever")),
        (3, ("2024-07-01", "A", "Coma")), (1, ("2024-07-01", "B", "Fever")), (3, ("2024-10-01", "A", "Coma")),
        (5, ("2024-02-30", "A", "Rash")), (5, (None, "A", "Rash")), (5, ("2024-01-01", None, "Rash")),
    ])).collect()
    rows = {(r.drug_name, r.adverse_event, r.receipt_quarter): r for r in got}
    first, second = rows["A", "Rash", "2024-Q1"], rows["A", "Rash", "2024-Q2"]
    assert (first.num_reports, first.is_signal, first.first_signal_quarter) == (2, False, "2024-Q2")
    assert math.isclose(first.prr, 5.0) and math.isclose(second.prr, 7.5)  # (2/2) / (2/10) and (30/40) / (10/100)
    assert math.isclose(second.prr_lower, 7.5 * math.exp(-1.96 * math.sqrt(1 / 30 - 1 / 40 + 1 / 10 - 1 / 100)))
    assert second.is_signal and second.num_reports == 30
    alone = rows["A", "Coma", "2024-Q3"]  # only this drug has it, and others report
    assert (alone.prr, alone.prr_lower, alone.is_signal) == (None, None, True)
    nothing_to_compare = rows["A", "Coma", "2024-Q4"]
    assert not nothing_to_compare.is_signal and nothing_to_compare.first_signal_quarter == "2024-Q3"
    assert rows["B", "Fever", "2024-Q3"].first_signal_quarter == "2024-Q1"  # then only B had it
    assert rows["A", "Fever", "2024-Q2"].first_signal_quarter is None
    assert len(rows) == len(got) == 10


def test_a_reaction_of_one_drug_alone_is_a_signal(spark):
    got = prr_signal_criteria(_reports(spark, [(10, ("2024-01-05", "A", "Coma")), (90, ("2024-01-05", "B", "Rash"))]))
    assert {(r.drug_name, r.prr, r.is_signal) for r in got.collect()} == {("A", None, True), ("B", None, True)}


def test_spellings_of_one_term(spark):
    rows = [
        ("Oed\u00e8me", "Oed\u00e8me, oedeme ,Rash"), ("Oede\u0300me", "OEDEME,oedeme "), (" rash", None), ("Rash-1", "Rash 1, ,"), (None, None), ("  ", ""),
    ]
    got = reaction_term_normalization_audit(spark.createDataFrame(rows, "primary_reaction string, reactions string"))
    assert {tuple(r) for r in got.collect()} == {
        # Of the two spellings used twice, the capital letter comes first in character order.
        ("Oed\u00e8me", "Oed\u00e8me", 1, 1), ("Oede\u0300me", "Oed\u00e8me", 1, 0), ("OEDEME", "Oed\u00e8me", 0, 1), ("oedeme ", "Oed\u00e8me", 0, 2),
        ("Rash", " rash", 0, 1), (" rash", " rash", 1, 0),
    }
