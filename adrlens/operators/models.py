"""Learned summaries of the reports, trained and applied with Spark MLlib.

Features are hashed (``FeatureHasher`` for categorical and numeric
columns, ``HashingTF`` for reaction terms), so there is no vocabulary to
collect on the driver and a NULL value simply contributes nothing. Models
are logistic regressions fitted by distributed L-BFGS; each is saved so
scoring can run apart from training.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrlens.functions.terms import reaction_terms
from adrlens.session import session_setting

# Widths of the hashed feature blocks: categorical and numeric fields,
# and each list of terms.
HASH_FEATURES = 1 << 15
TERM_FEATURES = 1 << 14

# Stored bytes of reports that one task of a fit reads.
TRAINING_SPLIT = 32 << 20

# Columns that describe the outcome being predicted and so may not be
# features of the fatality model.
FATALITY_EXCLUDED = (
    "serious", "serious_flags", "is_fatal", "is_life_threat", "is_hospitalized",
    "is_disabling", "reaction_outcomes", "patient_recovered",
)
CATEGORICAL = (
    "suspect_drug", "primary_reaction", "manufacturer", "pharm_class", "drug_route",
    "drug_count_category", "age_group", "patient_sex", "country", "brand_name",
)
# Numeric fields enter as bands (categorical), which tolerates impossible
# values such as ages of 720 and needs no scaling.
BANDS = (
    ("patient_age_years", 10.0, 0.0, 130.0),
    ("patient_weight_kg", 20.0, 0.0, 300.0),
    ("num_reactions", 1.0, 0.0, 10.0),
    ("num_drugs", 1.0, 0.0, 10.0),
)
NUMERIC: tuple[str, ...] = ()


def _band(col: str, width: float, low: float, high: float) -> F.Column:
    v = F.col(col).cast("double")
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when((v < low) | (v > high), F.lit("out_of_range"))
        .otherwise(F.floor(F.least(v, F.lit(high)) / F.lit(width)).cast("string"))
    )


@dataclass
class FittedModel:
    """Where a fitted model was saved and how it scored on held-out rows."""

    path: str
    metric_name: str
    metric: float | None

    def write_metrics(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.metric_name, self.metric)], "metric string, value double").write.mode(
            "overwrite"
        ).json(path)

    def as_json(self) -> str:
        return json.dumps({"model": self.path, self.metric_name: self.metric})


def _feature_stages(categorical, numeric, term_columns) -> list:
    stages = [
        FeatureHasher(
            inputCols=list(categorical) + list(numeric),
            categoricalCols=list(categorical),
            outputCol="_hashed",
            numFeatures=HASH_FEATURES,
        )
    ]
    outputs = ["_hashed"]
    for col in term_columns:
        stages.append(HashingTF(inputCol=f"{col}_terms", outputCol=f"_{col}_tf", numFeatures=TERM_FEATURES))
        outputs.append(f"_{col}_tf")
    stages.append(VectorAssembler(inputCols=outputs, outputCol="features"))
    return stages


BAND_COLUMNS = tuple(f"{c}_band" for c, *_ in BANDS)


def _prepare(raw: DataFrame, term_columns) -> DataFrame:
    out = raw
    for col in term_columns:
        out = out.withColumn(f"{col}_terms", F.coalesce(reaction_terms(col), F.array().cast("array<string>")))
    for col, width, low, high in BANDS:
        out = out.withColumn(f"{col}_band", _band(col, width, low, high))
    return out


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit on rows that are read in small pieces.

    The regression keeps the hashed features of each piece in memory itself,
    and those take many times the room of the compressed columns.
    """
    with session_setting(train.sparkSession, "spark.sql.files.maxPartitionBytes", TRAINING_SPLIT):
        return pipeline.fit(train)


def _positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


# ---- fatality risk ------------------------------------------------------------


def fatality_test_rows() -> F.Column:
    """Held-out rows: a report number ending in the digit 7."""
    return F.col("report_id").isNotNull() & F.col("report_id").endswith("7")


def fit_fatality_model(raw: DataFrame, model_path: str, max_iter: int = 40) -> FittedModel:
    """Fit P(fatal) on training rows, save it, and score the held-out AUC."""
    data = _prepare(raw, ["reactions", "drug_indication"])
    train = data.where(~F.coalesce(fatality_test_rows(), F.lit(False)) & F.col("is_fatal").isNotNull())
    train = train.withColumn("label", F.col("is_fatal").cast("double"))
    stages = _feature_stages(CATEGORICAL + BAND_COLUMNS, NUMERIC, ["reactions", "drug_indication"])
    lr = LogisticRegression(maxIter=max_iter, regParam=1e-4, elasticNetParam=0.0, standardization=False)
    model = _fit(Pipeline(stages=stages + [lr]), train)
    model.write().overwrite().save(model_path)
    auc = fatality_auc(raw, model_path)
    return FittedModel(model_path, "held_out_auc", auc)


def score_fatality(raw: DataFrame, model_path: str) -> DataFrame:
    """report_id and fatal_probability of every held-out row, repeats included."""
    model = PipelineModel.load(model_path)
    test = _prepare(raw.where(fatality_test_rows()), ["reactions", "drug_indication"])
    scored = model.transform(test)
    return scored.select("report_id", _positive_probability(scored).alias("fatal_probability"))


def fatality_auc(raw: DataFrame, model_path: str) -> float | None:
    model = PipelineModel.load(model_path)
    test = _prepare(raw.where(fatality_test_rows() & F.col("is_fatal").isNotNull()), ["reactions", "drug_indication"])
    scored = model.transform(test).withColumn("label", F.col("is_fatal").cast("double"))
    if scored.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)


# ---- seriousness answer -------------------------------------------------------


def severity_label() -> F.Column:
    """1 for the exact answer 'Yes', 0 for exactly 'No', NULL otherwise."""
    return F.when(F.col("serious") == "Yes", F.lit(1.0)).when(F.col("serious") == "No", F.lit(0.0))


def severity_test_rows() -> F.Column:
    """Held-out labelled rows: a report number ending in the digit 3."""
    return severity_label().isNotNull() & F.col("report_id").isNotNull() & F.col("report_id").endswith("3")


SEVERITY_CATEGORICAL = CATEGORICAL + ("is_fatal", "is_life_threat", "is_hospitalized", "is_disabling")


def _severity_prepare(raw: DataFrame) -> DataFrame:
    data = _prepare(raw, ["serious_flags", "reactions"])
    for flag in ("is_fatal", "is_life_threat", "is_hospitalized", "is_disabling"):
        data = data.withColumn(flag, F.col(flag).cast("string"))
    return data


def fit_severity_model(raw: DataFrame, model_path: str, max_iter: int = 40) -> FittedModel:
    """Fit P(answer is 'Yes') from criteria flags, drug and reaction; save; score accuracy."""
    data = _severity_prepare(raw).withColumn("label", severity_label())
    train = data.where(F.col("label").isNotNull() & ~F.coalesce(severity_test_rows(), F.lit(False)))
    stages = _feature_stages(SEVERITY_CATEGORICAL + BAND_COLUMNS, NUMERIC, ["serious_flags", "reactions"])
    lr = LogisticRegression(maxIter=max_iter, regParam=1e-3, standardization=False)
    model = _fit(Pipeline(stages=stages + [lr]), train)
    model.write().overwrite().save(model_path)
    return FittedModel(model_path, "held_out_accuracy", severity_accuracy(raw, model_path))


def score_severity(raw: DataFrame, model_path: str) -> DataFrame:
    """report_id, serious and severe_probability of unlabelled and held-out rows."""
    model = PipelineModel.load(model_path)
    rows = raw.where(severity_label().isNull() | severity_test_rows())
    scored = model.transform(_severity_prepare(rows))
    return scored.select(
        "report_id", F.col("serious"), _positive_probability(scored).alias("severe_probability")
    )


def severity_accuracy(raw: DataFrame, model_path: str) -> float | None:
    model = PipelineModel.load(model_path)
    test = _severity_prepare(raw.where(severity_test_rows())).withColumn("label", severity_label())
    scored = model.transform(test)
    row = scored.agg(
        F.avg(((_positive_probability(scored) >= 0.5).cast("double") == F.col("label")).cast("double"))
    ).first()
    return None if row[0] is None else float(row[0])


# ---- reaction profile clusters ----------------------------------------------------


def drug_reaction_profile_clusters(raw: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster drugs by the mix of their listed reaction terms.

    Each drug's profile is its count of reports per reaction term, hashed
    into a fixed-width vector and scaled to shares, so drugs with similar
    reaction mixes land together whatever their volume. Counts are
    aggregated per (drug, term) before they meet, so a very common drug
    is summed in every task first. Every drug with a listed term gets a
    cluster; a drug weighs as much as it has reports, so the noisy profiles
    of rare drugs hardly move the centres. Without such drugs there are no rows.
    """
    terms = raw.where(F.col("suspect_drug").isNotNull() & F.col("report_id").isNotNull()).select(
        F.col("suspect_drug").alias("drug_name"),
        F.explode(F.array_distinct(reaction_terms("reactions"))).alias("term"),
    )
    pair_counts = terms.groupBy("drug_name", "term").agg(F.count(F.lit(1)).alias("n"))
    reports = raw.where(F.col("report_id").isNotNull()).groupBy(F.col("suspect_drug").alias("drug_name")).agg(
        F.count(F.lit(1)).alias("num_reports")
    )
    # A term's index in the profile vector is a hash of the term; per-drug
    # profiles are assembled from (index, count) pairs bounded by the
    # number of distinct terms the drug has.
    width = 1 << 12
    indexed = pair_counts.withColumn("idx", F.pmod(F.xxhash64("term"), F.lit(width)).cast("int"))
    per_idx = indexed.groupBy("drug_name", "idx").agg(F.sum("n").cast("double").alias("n"))
    profiles = (
        per_idx.join(reports, "drug_name")
        .groupBy("drug_name", "num_reports")
        .agg(F.map_from_entries(F.collect_list(F.struct("idx", "n"))).alias("m"))
    )
    vectors = profiles.select(
        "drug_name",
        "num_reports",
        array_to_vector(
            F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
        ).alias("dense_profile"),
    )
    # The assembler keeps mostly empty vectors in sparse form.
    vectors = VectorAssembler(inputCols=["dense_profile"], outputCol="raw_profile").transform(vectors).drop("dense_profile")
    shares = Normalizer(inputCol="raw_profile", outputCol="features", p=1.0).transform(vectors).drop("raw_profile")
    shares = shares.persist(StorageLevel.MEMORY_AND_DISK)
    if shares.isEmpty():
        return shares.select("drug_name", F.lit(0).alias("cluster"), "num_reports")
    model = KMeans(k=k, seed=seed, maxIter=30, weightCol="num_reports").fit(shares)
    out = model.transform(shares).select("drug_name", F.col("prediction").alias("cluster"), "num_reports")
    return out
