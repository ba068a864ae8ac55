"""Learned summaries on small built tables whose answer is known."""

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from adrlens.operators import models
from adrlens.schema import RAW_COLUMNS, RAW_SCHEMA


def _table(spark, n=1200, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        fatal = rnd.random() < 0.3
        row = dict.fromkeys(RAW_COLUMNS)
        row.update(
            report_id=str(100000 + i) if i % 50 else None,
            suspect_drug=rnd.choice(["A", "B", "C"]),
            reactions=("Cardiac arrest, Nausea" if fatal else "Rash, Nausea") if rnd.random() < 0.9 else "Fatigue",
            primary_reaction="Nausea",
            is_fatal=fatal if i % 40 else None,
            is_hospitalized=rnd.random() < 0.5,
            serious="Yes" if fatal or rnd.random() < 0.2 else rnd.choice(["No", "No", " Yes", None]),
            serious_flags="death" if fatal else "",
            age_group=rnd.choice(["Adult", "Child", None]),
            patient_age_years=None if i % 7 == 0 else float(rnd.randint(1, 90)),
        )
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_fatality_model_scores_held_out_rows(spark, scratch):
    raw = _table(spark)
    fitted = models.fit_fatality_model(raw, f"{scratch}/fatality", max_iter=15)
    assert fitted.metric is not None and fitted.metric > 0.85
    PipelineModel.load(fitted.path)
    scored = models.score_fatality(raw, fitted.path)
    expected = raw.where(F.col("report_id").endswith("7")).count()
    assert scored.count() == expected
    assert scored.where((F.col("fatal_probability") < 0) | (F.col("fatal_probability") > 1)).count() == 0
    assert scored.columns == ["report_id", "fatal_probability"]


def test_severity_model_scores_unlabelled_and_held_out_rows(spark, scratch):
    raw = _table(spark)
    fitted = models.fit_severity_model(raw, f"{scratch}/severity", max_iter=15)
    assert fitted.metric is not None and fitted.metric > 0.8
    scored = models.score_severity(raw, fitted.path)
    unlabelled = raw.where(~F.coalesce(F.col("serious").isin("Yes", "No"), F.lit(False))).count()
    held_out = raw.where(F.col("serious").isin("Yes", "No") & F.col("report_id").endswith("3")).count()
    assert scored.count() == unlabelled + held_out
    assert scored.where(F.col("serious").isNull()).count() > 0


@pytest.mark.parametrize("k", [2])
def test_clusters_separate_distinct_reaction_mixes(spark, k):
    rows = []
    for drug, terms in [("D1", "Rash, Itch"), ("D2", "Rash, Itch"), ("D3", "Fever, Cough"), ("D4", "Fever, Cough")]:
        for i in range(30):
            row = dict.fromkeys(RAW_COLUMNS)
            row.update(report_id=f"{drug}{i}", suspect_drug=drug, reactions=terms)
            rows.append(tuple(row[c] for c in RAW_COLUMNS))
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = {r.drug_name: r.cluster for r in models.drug_reaction_profile_clusters(raw, k=k).collect()}
    assert got["D1"] == got["D2"] and got["D3"] == got["D4"] and got["D1"] != got["D3"]


def test_models_are_fitted_on_small_pieces_of_the_reports(spark):
    class Fit:
        def fit(self, train):
            return train.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert models._fit(Fit(), spark.range(1)) == str(models.TRAINING_SPLIT)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
