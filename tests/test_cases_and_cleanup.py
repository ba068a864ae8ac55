"""Hand-worked results of case resolution, escalations, clean-up, adjusted signals and repeated deliveries."""

import datetime
import math

from adrlens.operators.cases import duplicate_case_resolution, followup_escalations
from adrlens.operators.disproportionality import age_sex_adjusted_signals
from adrlens.schema import RAW_COLUMNS, RAW_SCHEMA


def test_cases_join_over_chains_of_shared_descriptions(spark):
    rows = [
        ("9", "A"), ("5", "A"), ("5", "B"), ("10", "B"), ("10", "B"), ("7", "C"), ("8", None), ("6", None), (None, "C"),
    ]
    reports = spark.createDataFrame([(i, d, "Rash", "2024-01-01", 50.0, "F", "US") for i, d in rows],
                                    "report_id string, suspect_drug string, primary_reaction string, receive_date string, patient_age_years double, patient_sex string, country string")
    got = {tuple(r) for r in duplicate_case_resolution(reports).collect()}
    assert got == {("9", "10", 3), ("5", "10", 3), ("10", "10", 3), ("7", "7", 1), ("8", "8", 1), ("6", "6", 1)}


def test_escalations_compare_the_first_and_the_last_day(spark):
    no = (False, None, False, False)
    rows = [
        ("1", "2024-01-01", *no), ("1", "02/01/2024", True, False, False, False), ("1", "2024-02-30", *no),
        ("2", "2024-01-01", True, False, False, False), ("2", "20240103", True, False, True, False),
        ("3", "2024-01-01", False, False, True, False), ("3", "2024-01-02", True, True, True, True), ("3", "2024-01-03", *no),
        ("4", "2024-01-01", *no), ("4", "2024-01-01", True, False, False, False), (None, "2024-01-01", *no),
    ]
    got = followup_escalations(spark.createDataFrame(rows, "report_id string, receive_date string, is_fatal boolean, is_life_threat boolean, is_hospitalized boolean, is_disabling boolean"))
    day = datetime.date
    assert {tuple(r) for r in got.collect()} == {
        ("1", day(2024, 1, 1), day(2024, 1, 2), 0.0, 4.0, True), ("2", day(2024, 1, 1), day(2024, 1, 3), 4.0, 6.0, False),
    }


def test_a_signal_that_only_reflects_age_disappears(spark):
    cells = [("Old", "A", "Fall", 40), ("Old", "A", "Rash", 40), ("Old", "B", "Fall", 10), ("Old", "B", "Rash", 10),
             (None, "A", "Fall", 1), (None, "A", "Rash", 9), (None, "B", "Fall", 9), (None, "B", "Rash", 81)]
    rows = [("1", d, e, group, "F") for group, d, e, n in cells for _ in range(n)]
    got = age_sex_adjusted_signals(spark.createDataFrame(rows, "report_id string, suspect_drug string, primary_reaction string, age_group string, patient_sex string"))
    fall = {(r.drug_name, r.adverse_event): r for r in got.collect()}["A", "Fall"]
    assert fall.num_reports == 41 and math.isclose(fall.ror, 41 * 91 / (49 * 19)) and math.isclose(fall.adjusted_ror, 1.0)


def test_only_rows_that_may_repeat_are_moved_to_find_copies(spark):
    from adrlens.operators.quality import deduplicate_rows

    # Made-up weights: 0.0 and -0.0 are one value, and so is every NaN.
    single = [(f"{i:04d}", None if i % 2 else "x", float(i)) for i in range(500)]
    several = [("r", None, 0.0), ("r", None, -0.0), ("r", "", 0.0), ("n", None, float("nan")), ("n", None, float("nan")), (None, None, None), (None, None, None)]
    nulls = {c: None for c in RAW_COLUMNS}
    rows = [tuple((nulls | {"report_id": i, "serious": s, "patient_weight_kg": w}).values()) for i, s, w in single + several]
    found = [(r.report_id, r.serious, str(r.patient_weight_kg).lstrip("-")) for r in deduplicate_rows(spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1)).collect()]
    assert sorted(found, key=str) == sorted({(i, s, str(w).lstrip("-")) for i, s, w in single + several}, key=str)
    in_place = [i for i, _, _ in found if i and i.isdigit()]
    assert in_place == sorted(in_place)
