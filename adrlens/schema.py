"""Report schemas.

The raw layout has 30 columns bound by position; every column is nullable
and nothing is enforced, so ``report_id`` may repeat or be NULL. The
normalised layout is the 13-column projection every indicator reads.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The 30 raw report columns, in file order, with their Spark types.
RAW_FIELDS: list[tuple[str, object]] = [
    ("report_id", StringType()),
    ("receive_date", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("quarter", StringType()),
    ("serious", StringType()),
    ("serious_flags", StringType()),
    ("is_fatal", BooleanType()),
    ("is_hospitalized", BooleanType()),
    ("is_life_threat", BooleanType()),
    ("is_disabling", BooleanType()),
    ("reactions", StringType()),
    ("primary_reaction", StringType()),
    ("reaction_outcomes", StringType()),
    ("patient_recovered", BooleanType()),
    ("num_reactions", IntegerType()),
    ("suspect_drug", StringType()),
    ("brand_name", StringType()),
    ("drug_route", StringType()),
    ("drug_indication", StringType()),
    ("manufacturer", StringType()),
    ("pharm_class", StringType()),
    ("num_drugs", IntegerType()),
    ("drug_count_category", StringType()),
    ("patient_age_years", DoubleType()),
    ("age_group", StringType()),
    ("patient_sex", StringType()),
    ("patient_weight_kg", DoubleType()),
    ("country", StringType()),
    ("report_age_days", IntegerType()),
]

RAW_SCHEMA = StructType([StructField(name, dtype, True) for name, dtype in RAW_FIELDS])
RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]

# The header line a well-formed report file starts with.
RAW_HEADER = ",".join(RAW_COLUMNS)

# Columns whose text must parse as a typed value.
BOOLEAN_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, BooleanType)]
INTEGER_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, IntegerType)]
DOUBLE_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, DoubleType)]
TYPED_COLUMNS = [n for n, t in RAW_FIELDS if not isinstance(t, StringType)]

# The same 30 columns, all read as text, used to audit typed fields.
RAW_TEXT_SCHEMA = StructType([StructField(name, StringType(), True) for name in RAW_COLUMNS])

NORMALIZED_COLUMNS: list[str] = [
    "report_id",
    "report_date",
    "drug_name",
    "drug_class",
    "adverse_event",
    "severity",
    "outcome",
    "age_group",
    "country",
    "manufacturer",
    "is_fatal",
    "is_hospitalized",
    "seriousness_score",
]
