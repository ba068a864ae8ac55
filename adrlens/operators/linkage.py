"""Report numbers that probably describe the same case, although a field differs or is missing."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrlens.operators.cleanup import clean_reports
from adrlens.session import stored

FIELDS = ("drug_name", "adverse_event", "receive_day", "age_years", "country", "patient_sex")
FEW_VALUES = ("country", "patient_sex")
MOST_CHANCE_MATCHES = 0.01
#: Keys are made a little too generously, so that rounding never hides a pair; the pairs are then checked exactly.
_SLACK = 1e-9


def _product(factors: list[Column], start: int) -> Column:
    return reduce(lambda a, b: a * b, factors, F.lit(float(start)))


def _telling_keys(reports: int, most: float) -> Column:
    """A key for each smallest set of a profile's values that already makes an agreement too rare for chance.

    Whatever two matching profiles agree in holds one such set, and both have its key.
    """
    keys = []
    for size in range(1, len(FIELDS) + 1):
        for chosen in combinations(FIELDS, size):
            shares = [F.col(f"share_{f}") for f in chosen]
            chance = _product(shares, reports)
            without_weakest = chance / (F.greatest(*shares) if size > 1 else shares[0])
            smallest = (chance <= most * (1 + _SLACK)) & (without_weakest > most * (1 - _SLACK))
            keys.append(F.when(smallest, F.xxhash64(F.lit("+".join(chosen)), *chosen)))
    return F.array_compact(F.array(*keys))


def probable_duplicate_reports(raw: DataFrame, most_chance_matches: float = MOST_CHANCE_MATCHES) -> DataFrame:
    """Pairs of report numbers whose rows agree in more than chance explains and differ in one field at most.

    ``chance_matches`` is how many reports would agree as much by chance: the
    number of reports times the shares of the values that agree. A missing
    value says nothing. Rows with the same values are compared as one, and
    only with those that share a set of values rare enough to tell a case, so
    the work follows the number of duplicates and not of reports with a common
    drug.
    """
    rows = clean_reports(raw, carry=("patient_sex",)).where("report_id IS NOT NULL")
    rows = stored(rows.select("report_id", *FIELDS, F.unhex(F.md5(F.to_json(F.struct(*FIELDS)))).alias("profile")), "profiles")
    reports = rows.select(F.count_distinct("report_id")).first()[0]
    repeated = (F.min("report_id") < F.max("report_id")).alias("repeated")
    profiles = rows.groupBy("profile", *FIELDS).agg(repeated)
    given = rows.select([F.count(f).alias(f) for f in FIELDS]).first()
    for f in FIELDS:
        shares = rows.where(F.col(f).isNotNull()).groupBy(f).agg((F.count("*") / F.lit(max(given[f], 1))).alias(f"share_{f}"))
        # Few values would put all profiles in few tasks, if these were dealt out by value.
        profiles = profiles.join(F.broadcast(shares) if f in FEW_VALUES else shares, f, "left")
    profiles = stored(profiles, "shares")

    keys = profiles.select("profile", F.explode(_telling_keys(reports, most_chance_matches)).alias("key"))
    met = keys.withColumnRenamed("profile", "a").join(keys.withColumnRenamed("profile", "b"), "key").where("a < b").select("a", "b").distinct()
    # A profile of a single report has no pair within itself.
    same = profiles.where("repeated").select(F.col("profile").alias("a"), F.col("profile").alias("b"))

    def side(name: str) -> DataFrame:
        return profiles.select(F.col("profile").alias(name), F.struct(*FIELDS, *[f"share_{f}" for f in FIELDS]).alias(f"of_{name}"))

    agree = {f: F.col(f"of_a.{f}") == F.col(f"of_b.{f}") for f in FIELDS}
    differing = sum((F.when(~same_value, 1).otherwise(0) for same_value in agree.values()), F.lit(0))
    # Equal values have equal shares. Reading both lets Spark shuffle the profiles once for both sides.
    shares = {f: F.least(f"of_a.share_{f}", f"of_b.share_{f}") for f in FIELDS}
    chance = _product([F.when(same_value, shares[f]).otherwise(1.0) for f, same_value in agree.items()], reports)
    matches = (
        met.union(same).join(side("a"), "a").join(side("b"), "b")
        .where(differing <= 1)
        .select("a", "b", chance.alias("chance_matches"))
        .where(F.col("chance_matches") <= most_chance_matches)
    )
    numbers = rows.select("report_id", "profile").distinct()
    return (
        matches.join(numbers.select(F.col("profile").alias("a"), F.col("report_id").alias("id_a")), "a")
        .join(numbers.select(F.col("profile").alias("b"), F.col("report_id").alias("id_b")), "b")
        .where("id_a < id_b OR (a <> b AND id_a <> id_b)")
        .groupBy(F.least("id_a", "id_b").alias("report_id_a"), F.greatest("id_a", "id_b").alias("report_id_b"))
        .agg(F.min("chance_matches").alias("chance_matches"))
    )
