"""A small report table of edge cases, built row by row for the tests.

Columns not listed are NULL. Each entry is repeated ``copies`` times.
"""

from adrlens.schema import RAW_COLUMNS, RAW_SCHEMA

FIELDS = (
    "report_id", "receive_date", "serious", "is_fatal", "is_life_threat", "is_hospitalized",
    "is_disabling", "patient_recovered", "suspect_drug", "primary_reaction", "manufacturer", "age_group",
)

# (copies, values in FIELDS order)
EDGE_ROWS = [
    (8, ("a", "2020-01-15", "No", False, False, False, False, True, "ALPHA", "Nausea", "M1", "Adult")),
    (2, ("b", "2020-02-01", "Yes", False, False, True, False, False, "ALPHA", "Nausea", "M1", "Elderly")),
    (1, ("c", "2020-02-20", "Yes", True, True, True, True, False, "ALPHA", "Death", "M1", "Elderly")),
    (10, ("d", "2020-01-31", "Yes", False, False, True, False, True, "BETA", "Rash", "M2", "Adult")),
    (1, (None, "2020-02-02", "Yes", True, False, False, False, False, "BETA", "Rash", "M2", "Adult")),
    (11, ("f", "2021-12-31", "yes", None, None, None, None, None, "GAMMA", None, None, None)),
    (1, ("g", None, None, False, True, False, True, None, None, "Rash", "M2", "Child")),
    (1, ("h", "20200315", "Yes", None, False, None, True, True, "ALPHA", None, "M1", "Adult")),
    (1, (None, "2022-06-01", "Yes", False, False, False, False, True, "DELTA", "Fever", "M3", "Child")),
]


def edge_tuples(entries=EDGE_ROWS):
    out = []
    for copies, values in entries:
        row = dict.fromkeys(RAW_COLUMNS)
        row.update(zip(FIELDS, values))
        out.extend([tuple(row[c] for c in RAW_COLUMNS)] * copies)
    return out


def edge_frame(spark, entries=EDGE_ROWS):
    return spark.createDataFrame(edge_tuples(entries), RAW_SCHEMA)
