"""Made-up delivered files with short, long, quoted and ill-typed records."""

import csv
import datetime
import glob

import pytest

from adrlens.schema import RAW_COLUMNS, RAW_SCHEMA
from adrlens.sinks import extract_split
from adrlens.streaming.report_table import ReportTable

FILES = "file_id long, modified_at timestamp"
LINES = "file_id long, line_no int, line string"


def at(day):
    return datetime.datetime(2026, 1, day)


def test_extract_is_cut_in_file_order_with_its_text_unchanged(spark, scratch, monkeypatch):
    monkeypatch.setattr(extract_split, "BLOCK_LINES", 3)
    files = spark.createDataFrame([(1, at(9)), (2, at(3)), (3, at(9)), (4, at(5))], FILES)
    text = {
        2: ["id,note\r", "1,3.0\r", "", '2,"a ""b"", c"', '3,"two', 'lines",x,y'],
        4: ["another header"],
        1: ["ID", '4,5" tube', "5", " 6 , 45d"],
        3: ["id,note", "1,3.0", '"",'],
    }
    lines = spark.createDataFrame([(f, i, t) for f, of_file in text.items() for i, t in enumerate(of_file, 1)], LINES).repartition(3)
    found = extract_split.split_extract(files, lines, f"{scratch}/out", 3)
    assert sorted(map(tuple, found.collect())) == [(1, 3, 2, 2, 2, 5), (2, 3, 1, 2, 1, 4), (3, 2, 3, 2, 3, 3)]
    written = []
    for k in (1, 2, 3):
        (path,) = glob.glob(f"{scratch}/out/chunk={k}/*.txt")
        with open(path, newline="") as file:
            rows = list(csv.reader(file))
        assert rows[0] == ["id", "note"]
        written += rows[1:]
    assert written == [["1", "3.0"], ["2", 'a "b", c'], ["3", "two\nlines", "x", "y"], ["4", '5" tube'], ["5"], [" 6 ", " 45d"], ["1", "3.0"], ["", ""]]
    assert extract_split.split_extract(files, lines.where("line_no = 1"), f"{scratch}/out", 3).count() == 0
    assert not glob.glob(f"{scratch}/out/chunk=*")
    with pytest.raises(ValueError):
        extract_split.split_extract(files, lines, f"{scratch}/out", 0)


def record(**values):
    return ",".join(str(values.get(c, "")) for c in RAW_COLUMNS)


def test_report_table_keeps_the_latest_version_and_merges_no_file_twice(spark, scratch):
    def report(i, day, drug):
        return tuple({"report_id": i, "receive_date": day, "suspect_drug": drug}.get(c) for c in RAW_COLUMNS)

    extract = spark.createDataFrame([report("A", "2026-01-05", "old"), report("B", "2026-01-09", "stays"), report("C", None, "undated"), report(None, "2026-01-09", "x")], RAW_SCHEMA)
    files = spark.createDataFrame([(7, at(2)), (5, at(2)), (9, at(4))], FILES)
    text = {
        5: [record(report_id="A", receive_date="05/01/2026", suspect_drug="from 5"), record(report_id="D", receive_date="20260230", suspect_drug="no such day")],
        7: [record(report_id="A", receive_date="20260105", suspect_drug="from 7"), record(report_id="A", receive_date="2026-01-05", suspect_drug="later in 7"), record(report_id="B", receive_date="2026-01-08")],
        9: [record(report_id="C", suspect_drug="undated too"), record(receive_date="2026-01-09")],
    }
    lines = spark.createDataFrame([(f, i, t) for f, of_file in text.items() for i, t in enumerate(["header", *of_file], 1)], LINES)
    table = ReportTable(spark, f"{scratch}/table", buckets=8)
    table.load(extract)
    table.merge_files(files.where("file_id <> 9"), lines)
    before = set(glob.glob(f"{scratch}/table/data/merge=*/bucket=*"))
    again = ReportTable(spark, f"{scratch}/table", buckets=8)  # as after a restart
    again.load(extract.limit(1))
    again.merge_files(files, lines)
    new = set(glob.glob(f"{scratch}/table/data/merge=*/bucket=*")) - before
    assert len(new) == 1 and "merge=3" in new.pop()  # file 9 alone, and only the bucket of C
    day = datetime.date
    assert {tuple(r)[:3] + (r.suspect_drug,) for r in again.current().collect()} == {
        ("A", day(2026, 1, 5), 7, "later in 7"), ("B", day(2026, 1, 9), None, "stays"), ("C", None, 9, "undated too"), ("D", None, 5, "no such day"),
    }
    assert sorted(r.file_id for r in again.merged_files().collect()) == [5, 7, 9]
    # Files 5 and 7 were merged in one pass, and the table of each is there.
    assert len(glob.glob(f"{scratch}/table/log/merge=*")) == 3
    for file, version in {5: (5, "from 5"), 7: (7, "later in 7")}.items():
        then = {r.report_id: (r.file_id, r.suspect_drug) for r in again.current(after=file).collect()}
        assert then == {"A": version, "B": (None, "stays"), "C": (None, "undated"), "D": (5, "no such day")}
