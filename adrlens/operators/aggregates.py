"""General grouped operators the indicators are presets of.

* ``count_by``: reports (non-NULL ``report_id``) per key.
* ``severity_profile``: reports, mean seriousness and a weighted score per key.
* ``flag_rate``: share of true among known flag values per key, above a
  minimum number of reports.

All are single ``groupBy`` aggregations whose functions (count, sum, avg)
combine partially on the map side, so a key holding a large share of the
rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrlens.functions.labels import weighted_score

# Weights of the per-drug and per-manufacturer risk score.
RISK_WEIGHTS = (0.4, 0.6)
# Weights of the per drug and reaction signal score.
SIGNAL_WEIGHTS = (0.3, 0.7)
# Rates are published only for keys with strictly more reports than this.
MIN_REPORTS = 10


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def reports_count(id_col: str = "report_id") -> Column:
    """Rows with a non-NULL report number; repeats count each time."""
    return F.count(F.col(id_col))


def count_by(
    df: DataFrame,
    keys: str | Sequence[str],
    name: str,
    counted: str = "report_id",
) -> DataFrame:
    """``keys`` plus ``name`` = count of non-NULL ``counted`` values per key.

    A NULL key is a group of its own; a group whose counted values are all
    NULL appears with 0.
    """
    return df.groupBy(*_keys(keys)).agg(F.count(F.col(counted)).alias(name))


def severity_profile(
    df: DataFrame,
    keys: str | Sequence[str],
    score_name: str | None = None,
    weights: tuple[float, float] = RISK_WEIGHTS,
) -> DataFrame:
    """Per key: ``num_reports``, ``mean_severity`` and optionally a weighted score.

    ``mean_severity`` averages over all the key's rows, NULL report numbers
    included, so its denominator can exceed ``num_reports``.
    """
    out = df.groupBy(*_keys(keys)).agg(
        reports_count().alias("num_reports"),
        F.avg("seriousness_score").alias("mean_severity"),
    )
    if score_name:
        out = out.withColumn(
            score_name, weighted_score("num_reports", "mean_severity", *weights)
        )
    return out


def flag_rate(
    df: DataFrame,
    keys: str | Sequence[str],
    flag: str,
    rate_name: str,
    more_than: int = MIN_REPORTS,
) -> DataFrame:
    """Share of true among the key's non-NULL ``flag`` values, for keys with
    more than ``more_than`` reports. NULL when every value is NULL."""
    out = df.groupBy(*_keys(keys)).agg(
        reports_count().alias("num_reports"),
        F.avg(F.col(flag).cast("int")).alias(rate_name),
    )
    return min_support(out, more_than)


def min_support(agg: DataFrame, more_than: int = MIN_REPORTS, col: str = "num_reports") -> DataFrame:
    """Keep groups with strictly more than ``more_than`` reports."""
    return agg.where(F.col(col) > F.lit(more_than))


def order_result(
    df: DataFrame, column: str, descending: bool = True, tie_keys: Sequence[str] = ()
) -> DataFrame:
    """Global sort on one column, ties broken by the group keys.

    Descending puts NULL last and ascending puts NULL first.
    """
    primary = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_first()
    return df.orderBy(primary, *[F.col(k).asc_nulls_first() for k in tie_keys])
