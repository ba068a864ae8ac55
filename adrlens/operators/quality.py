"""Data quality audits and repeat handling over raw reports.

Exact row identity uses all 30 columns: two rows are the same when every
column is equal, a NULL matching a NULL. Spark's grouping already treats
NULLs as equal and compares text exactly, so row identity is a ``groupBy``
over all columns. Where only counts of distinct rows are wanted, two 64-bit
hashes of a row stand for it, and identical rows are first collapsed with a
multiplicity, which keeps every step partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrlens.functions.dates import receive_day
from adrlens.functions.labels import severity_label
from adrlens.functions.terms import folded_term
from adrlens.schema import RAW_COLUMNS


#: Bits that mark the hashes of repeated rows; every task gets all of them.
MARKS = 1 << 25


def deduplicate_rows(raw: DataFrame) -> DataFrame:
    """Each distinct row once over all 30 columns, in the report layout.

    Equal rows have equal hashes, so a row whose hash occurs once is distinct
    and stays where it is. Hashes that occur again each set one bit of
    ``MARKS``, and only rows whose bit is set are shuffled and compared in
    full. Two hashes may share a bit, which costs a comparison but no row.
    """
    rows = raw.select(*RAW_COLUMNS)
    row_hash = F.xxhash64(*RAW_COLUMNS)
    word, bit = F.pmod(F.shiftright("_hash", 6), F.lit(MARKS // 64)), F.col("_hash").bitwiseAND(F.lit(63)).cast("int")
    repeated = rows.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marks = repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    marked = rows.withColumn("_hash", row_hash).withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    again = F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), bit) == 1
    return marked.where(~again).select(*RAW_COLUMNS).union(marked.where(again).select(*RAW_COLUMNS).dropDuplicates())


def serious_value_audit(raw: DataFrame) -> DataFrame:
    """Every raw spelling of the seriousness answer, its rows and its label."""
    audit = raw.groupBy("serious").agg(F.count(F.lit(1)).alias("num_rows"))
    audit = audit.select("serious", "num_rows", severity_label("serious").alias("severity"))
    return audit.orderBy(F.col("num_rows").desc(), F.col("serious").asc_nulls_first())


def column_null_profile(raw: DataFrame) -> DataFrame:
    """Per column: NULL count, non-NULL count and number of distinct values.

    The table is unpivoted to (column, value) pairs and grouped twice, so
    the distinct counts of all 30 columns share one shuffle of partially
    aggregated pairs instead of one expansion per distinct aggregate.
    Doubles are compared by value: 0.0 and -0.0 are one value.
    """
    as_text = []
    for field in raw.select(*RAW_COLUMNS).schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "double":
            c = c + F.lit(0.0)
        as_text.append(c.cast("string").alias(field.name))
    long = raw.select(*as_text).unpivot(
        ids=[], values=RAW_COLUMNS, variableColumnName="column_name", valueColumnName="value"
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0))).alias("null_count"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("non_null_count"),
        F.count(F.col("value")).alias("num_distinct"),
    )


def _versions(raw: DataFrame, *columns: str) -> DataFrame:
    """The distinct rows of each report number, as ``columns`` and the number of ``copies``.

    Rows are told apart by two independent 64-bit hashes over all columns, so
    that only the named ones are shuffled. A hash passes over NULL, so it also
    covers which columns are NULL.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in RAW_COLUMNS])
    hashes = {f"_hash{seed}": F.xxhash64(F.lit(seed), nulls, *RAW_COLUMNS) for seed in (1, 2)}
    rows = raw.where(F.col("report_id").isNotNull()).withColumns(hashes)
    return rows.groupBy("report_id", *columns, *hashes).agg(F.count(F.lit(1)).alias("copies")).drop(*hashes)


def duplicate_report_audit(raw: DataFrame) -> DataFrame:
    """Report numbers on two or more rows, with distinct versions and date range."""
    rows = _versions(raw, "receive_date")
    audit = rows.groupBy("report_id").agg(
        F.sum("copies").alias("num_rows"),
        F.count(F.lit(1)).alias("num_distinct_rows"),
        F.min(receive_day("receive_date")).alias("first_receive_day"),
        F.max(receive_day("receive_date")).alias("last_receive_day"),
    )
    return audit.where(F.col("num_rows") >= 2)


def latest_report_versions(raw: DataFrame) -> DataFrame:
    """One current version per report number: a row with the latest receipt day.

    The latest row is picked with ``max`` over a struct led by the day, so
    it is a partial aggregate; a report number on very many rows is reduced
    within each task first.
    """
    rows = _versions(raw, "receive_date", "serious", "is_fatal", "suspect_drug")
    latest = rows.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("num_versions"),
        F.max(
            F.struct(
                receive_day("receive_date").alias("receive_day"),
                F.col("serious"),
                F.col("is_fatal"),
                F.col("suspect_drug"),
            )
        ).alias("latest"),
    )
    return latest.select(
        "report_id",
        F.col("latest.receive_day").alias("receive_day"),
        "num_versions",
        F.col("latest.serious").alias("serious"),
        F.col("latest.is_fatal").alias("is_fatal"),
        F.col("latest.suspect_drug").alias("suspect_drug"),
    )


def drug_name_variant_audit(raw: DataFrame) -> DataFrame:
    """Drug names spelled several ways, differing only in case or outer spaces."""
    named = raw.where(F.col("suspect_drug").isNotNull()).select(
        F.col("suspect_drug"), F.upper(F.trim(F.col("suspect_drug"))).alias("normalized_name")
    )
    spellings = named.groupBy("normalized_name", "suspect_drug").agg(F.count(F.lit(1)).alias("n"))
    audit = spellings.groupBy("normalized_name").agg(
        F.count(F.lit(1)).alias("num_spellings"),
        F.sum("n").alias("num_rows"),
        F.sum(
            F.when(F.col("suspect_drug") == F.col("normalized_name"), F.col("n")).otherwise(F.lit(0))
        ).alias("num_canonical_rows"),
    )
    return audit.where(F.col("num_spellings") >= 2)


def reaction_term_normalization_audit(raw: DataFrame) -> DataFrame:
    """Spellings of reaction terms that differ only in letter case, outer spaces or accents.

    Spellings come from ``primary_reaction`` and from the pieces of
    ``reactions``, and are counted for each. The most frequent spelling of a
    term is the preferred one; of equally frequent ones, the first in character order.
    """
    def used(spelling: Column, primary: int) -> Column:
        return F.struct(spelling.alias("spelling"), F.lit(primary).alias("primary"))

    listed = F.transform(F.split("reactions", ",", -1), lambda piece: used(F.ltrim(piece), 0))
    every = F.concat(F.array(used(F.col("primary_reaction"), 1)), F.coalesce(listed, F.array()))
    uses = raw.select(F.explode(every).alias("use")).select("use.*").where(F.trim("spelling") != "")
    spellings = uses.groupBy("spelling").agg(
        F.sum("primary").alias("num_primary"), F.sum(1 - F.col("primary")).alias("num_listed")
    )
    term = Window.partitionBy(folded_term("spelling"))
    best = F.min(F.struct(-(F.col("num_primary") + F.col("num_listed")), "spelling")).over(term)
    return (
        spellings.select("spelling", best["spelling"].alias("preferred_spelling"), "num_primary", "num_listed",
                         F.count(F.lit(1)).over(term).alias("_spellings"))
        .where("_spellings > 1")
        .drop("_spellings")
    )


CASE_COLUMNS = ["suspect_drug", "primary_reaction", "receive_date", "patient_age_years", "patient_sex", "country"]


def suspected_duplicate_cases(raw: DataFrame) -> DataFrame:
    """Groups of different report numbers describing the same case."""
    present = F.col("report_id").isNotNull()
    for c in CASE_COLUMNS:
        present = present & F.col(c).isNotNull()
    keyed = raw.where(present)
    ids = keyed.select(*CASE_COLUMNS, "report_id").distinct()
    cases = ids.groupBy(*CASE_COLUMNS).agg(
        F.count(F.lit(1)).alias("num_report_ids"),
        F.min("report_id").alias("min_report_id"),
        F.max("report_id").alias("max_report_id"),
    )
    return cases.where(F.col("num_report_ids") >= 2)


def flag_consistency_audit(raw: DataFrame) -> DataFrame:
    """Rows per raw seriousness answer and whether any criterion flag is set."""
    any_flag = F.col("is_fatal") | F.col("is_life_threat") | F.col("is_hospitalized") | F.col("is_disabling")
    return raw.groupBy(F.col("serious"), any_flag.alias("any_flag")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )


def implied_age_group(age: str = "patient_age_years") -> F.Column:
    """The age group a patient's age implies; 'Invalid' below 0 or above 130."""
    a = F.col(age)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when((a < 0) | (a > 130), F.lit("Invalid"))
        .when(a < 18, F.lit("Child"))
        .when(a < 65, F.lit("Adult"))
        .otherwise(F.lit("Elderly"))
    )


def age_group_consistency(raw: DataFrame) -> DataFrame:
    """Rows per reported age group and the group implied by the age."""
    return raw.groupBy(F.col("age_group"), implied_age_group().alias("implied_group")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )


def manufacturer_name_variant_audit(raw: DataFrame) -> DataFrame:
    """Maker names spelled several ways: differing only in letter case,
    surrounding spaces or full stops (``Acme Pharma Inc.`` and
    ``ACME PHARMA INC``)."""
    named = raw.where(F.col("manufacturer").isNotNull()).select(
        F.col("manufacturer"),
        F.upper(F.trim(F.regexp_replace(F.col("manufacturer"), r"\.", ""))).alias("normalized_name"),
    )
    spellings = named.groupBy("normalized_name", "manufacturer").agg(F.count(F.lit(1)).alias("n"))
    audit = spellings.groupBy("normalized_name").agg(
        F.count(F.lit(1)).alias("num_spellings"),
        F.sum("n").alias("num_rows"),
        F.max(F.struct("n", "manufacturer")).alias("top"),
    )
    return audit.where(F.col("num_spellings") >= 2).select(
        "normalized_name", "num_spellings", "num_rows",
        F.col("top.manufacturer").alias("most_common_spelling"),
        F.col("top.n").alias("most_common_rows"),
    )


def country_code_audit(raw: DataFrame) -> DataFrame:
    """Raw reporter country values that are not exactly two upper-case letters.

    Per such value: its rows, and ``suggested_code`` when the value is two
    letters once trimmed and upper-cased (``us`` gives ``US``); values that
    spell a country out have no suggestion.
    """
    bad = raw.where(F.col("country").isNotNull() & ~F.col("country").rlike("^[A-Z]{2}$"))
    counted = bad.groupBy("country").agg(F.count(F.lit(1)).alias("num_rows"))
    fixed = F.upper(F.trim(F.col("country")))
    return counted.select(
        "country",
        "num_rows",
        F.when(fixed.rlike("^[A-Z]{2}$"), fixed).alias("suggested_code"),
    )
