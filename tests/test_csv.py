"""CSV reading, writing, round trips and chunked export."""

import glob
import os

import pytest

from adrlens.plans import queries
from adrlens.schema import RAW_COLUMNS
from adrlens.sources.csv_reports import read_reports_csv


def _row(**kw):
    values = {c: None for c in RAW_COLUMNS}
    values.update(kw)
    return tuple(values[c] for c in RAW_COLUMNS)


# Awkward text values; all made up for the test.
TRICKY = [
    _row(report_id="1", drug_indication='Pain, "severe", chronic', suspect_drug=" orvelantide "),
    _row(report_id="2", reactions="Nausée, Céphalée", serious=" Yes", patient_weight_kg=0.1 + 0.2),
    _row(report_id="3", drug_indication="line one\nline two", patient_age_years=1e-7),
    _row(report_id=None, receive_date="20200315", is_fatal=True, is_disabling=False),
    _row(report_id="3", drug_indication="line one\nline two", patient_age_years=1e-7),
]


def test_permissive_parsing_by_position(spark, scratch):
    folder = os.path.join(scratch, "dialect")
    os.makedirs(folder)
    # Header names in another order are ignored; fields bind by position.
    header = ",".join(reversed(RAW_COLUMNS))
    lines = [
        header,
        "10,2020-01-01,3.0,x,Q1,Yes,,True,1,FALSE, true,a,b,c,Yes,2,DRUG,,,,,,,,,,,,,",
        "11,2020-01-02",
        "",
        ",".join(["12"] + [""] * 29 + ["extra", "extra"]),
    ]
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = {r.report_id: r for r in read_reports_csv(spark, folder).collect()}
    assert set(rows) == {"10", "11", "12"}
    r = rows["10"]
    assert r.year is None and r.month is None
    assert r.is_fatal is True and r.is_hospitalized is None and r.is_life_threat is False
    assert r.is_disabling is None and r.patient_recovered is None
    assert r.suspect_drug == "DRUG"
    assert rows["11"].receive_date == "2020-01-02" and rows["11"].serious is None
    assert read_reports_csv(spark, os.path.join(scratch, "dialect")).count() == 3
    with pytest.raises(Exception):
        read_reports_csv(spark, folder, strict_header=True).collect()


def test_lines_of_one_file_may_end_differently(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    last = ["1"] + [""] * 28 + ["20"]
    with open(os.path.join(folder, "part.csv"), "wb") as fh:
        fh.write((",".join(RAW_COLUMNS) + "\r\n" + ",".join(last) + "\r\n" + ",".join(last) + "\n" + ",".join(last)).encode())
    assert [r.report_age_days for r in read_reports_csv(spark, folder).collect()] == [20, 20, 20]


def test_missing_folder_raises_and_empty_folder_is_empty(spark, scratch):
    with pytest.raises(Exception):
        read_reports_csv(spark, os.path.join(scratch, "nope")).collect()
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert read_reports_csv(spark, empty).count() == 0
