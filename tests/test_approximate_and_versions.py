"""Queries whose answer is a bound or a choice: sketches against exact
counts, latest versions against their defining properties, and EBGM
shrinkage against the raw observed-to-expected ratio."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adrlens.operators import disproportionality as dp
from adrlens.operators import quality as qa
from adrlens.operators import sketches as sk
from adrlens.sources.tables import read_reports
from tests.conftest import data_dir, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_bounds(spark, folder):
    raw = read_reports(spark, data_dir(folder))
    got = sk.approx_distinct_reports_by_drug(raw).toPandas()
    exact = duck(data_dir(folder)).execute(
        "SELECT suspect_drug AS drug_name, COUNT(DISTINCT report_id) AS n FROM drug_event_reports GROUP BY 1"
    ).df()
    m = got.merge(exact, on="drug_name", how="outer")
    assert len(m) == len(exact) == len(got)
    err = (m.approx_distinct_reports - m.n).abs()
    assert ((err <= 0.05 * m.n) | (m.n == 0)).mean() >= 0.95
    assert (err <= (0.2 * m.n).clip(lower=2)).all()
    # Repeating every row leaves every estimate unchanged.
    again = sk.approx_distinct_reports_by_drug(raw.unionAll(raw)).toPandas()
    assert got.sort_values("drug_name", na_position="first").approx_distinct_reports.tolist() == \
        again.sort_values("drug_name", na_position="first").approx_distinct_reports.tolist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_age_quantiles_within_rank_error(spark, folder):
    raw = read_reports(spark, data_dir(folder))
    got = sk.approx_age_quantiles_by_group(raw).toPandas()
    ages = raw.where("patient_age_years IS NOT NULL").select("age_group", "patient_age_years").toPandas()
    assert len(got) == ages.age_group.nunique(dropna=False)
    for row in got.itertuples():
        group = ages[ages.age_group.isna()] if row.age_group is None else ages[ages.age_group == row.age_group]
        values = group.patient_age_years.sort_values().to_numpy()
        n = len(values)
        assert row.num_ages == n
        assert row.age_p50 <= row.age_p90
        for q, v in ((0.5, row.age_p50), (0.9, row.age_p90)):
            assert v in set(values)
            lo = (values < v).sum()
            hi = (values <= v).sum()
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_versions_properties(spark, folder):
    raw = read_reports(spark, data_dir(folder))
    got = qa.latest_report_versions(raw).toPandas().set_index("report_id")
    con = duck(data_dir(folder))
    rows = con.execute(
        """
        SELECT report_id, serious, is_fatal, suspect_drug,
               CAST(CASE WHEN regexp_full_match(receive_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(receive_date, '%Y-%m-%d')
                    WHEN regexp_full_match(receive_date, '\\d{8}') THEN try_strptime(receive_date, '%Y%m%d')
                    WHEN regexp_full_match(receive_date, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(receive_date, '%d/%m/%Y') END AS DATE) AS day
        FROM drug_event_reports WHERE report_id IS NOT NULL
        """
    ).df()
    versions = con.execute(
        "SELECT report_id, COUNT(*) AS v FROM (SELECT DISTINCT * FROM drug_event_reports WHERE report_id IS NOT NULL) GROUP BY 1"
    ).df().set_index("report_id")
    assert set(got.index) == set(versions.index)
    assert (got.num_versions == versions.v.reindex(got.index)).all()
    latest = rows.groupby("report_id").day.max()
    got_day = pd.to_datetime(got.receive_day)
    assert ((got_day == pd.to_datetime(latest.reindex(got.index))) | (got_day.isna() & latest.reindex(got.index).isna())).all()

    def key(v):
        return "<null>" if v is None or v is pd.NA or (isinstance(v, float) and pd.isna(v)) else str(v)

    candidates = {}
    for r in rows.itertuples():
        best = latest[r.report_id]
        if (pd.isna(best) and pd.isna(r.day)) or (not pd.isna(best) and r.day == best):
            candidates.setdefault(r.report_id, set()).add((key(r.serious), key(r.is_fatal), key(r.suspect_drug)))
    for rid, r in got.iterrows():
        assert (key(r.serious), key(r.is_fatal), key(r.suspect_drug)) in candidates[rid]


def test_ebgm_shrinks_toward_prior(spark):
    raw = read_reports(spark, data_dir("sf0.01"))
    got = dp.ebgm_shrinkage_signals(raw).toPandas()
    pairs = spark.createDataFrame(got[["n", "expected"]]).withColumn("ratio", F.col("n") / F.col("expected"))
    alpha, beta = dp.fit_gamma_prior(pairs)
    prior_mean = alpha / beta
    post_mean = (alpha + got.n) / (beta + got.expected)
    lo = got.observed_to_expected.clip(upper=prior_mean)
    hi = got.observed_to_expected.clip(lower=prior_mean)
    assert ((post_mean >= lo - 1e-9) & (post_mean <= hi + 1e-9)).all()
    assert (got.ebgm <= post_mean + 1e-9).all() and (got.ebgm > 0).all()
    assert (got.eb05 <= got.ebgm + 1e-9).all()
    # A pair seen once with a large ratio is pulled far below it.
    lucky = got[(got.n == 1) & (got.observed_to_expected > 10 * prior_mean)]
    assert (lucky.ebgm < lucky.observed_to_expected / 2).all()


def test_versions_are_told_apart_by_every_column_without_shuffling_them(spark):
    from adrlens.operators import quality
    from adrlens.schema import RAW_COLUMNS, RAW_SCHEMA

    def row(**values):
        return tuple(values.get(c) for c in RAW_COLUMNS)

    first, second = row(report_id="A", brand_name="x"), row(report_id="A", drug_route="x")  # one text, in neighbouring columns
    raw = spark.createDataFrame([first, first, second, row(report_id="B"), row(brand_name="x")], RAW_SCHEMA)
    audit, latest = quality.duplicate_report_audit(raw), quality.latest_report_versions(raw)
    assert [tuple(r)[:3] for r in audit.collect()] == [("A", 3, 2)]
    assert {(r.report_id, r.num_versions) for r in latest.collect()} == {("A", 2), ("B", 1)}
    for result in (audit, latest):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
        assert len(grouped) == 2 and not any("brand_name" in line for line in grouped)
