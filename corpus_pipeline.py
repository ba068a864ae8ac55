"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before it kept and returns what
stays; the last one returns the mixture. ``run`` applies them one after
another, writing every result to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrlens.llm.decontaminate import drop_contaminated
from adrlens.llm.mixing import mix_documents
from adrlens.llm.near_duplicates import near_duplicate_groups
from adrlens.llm.quality import fit_quality, score_quality
from adrlens.llm.repeats import remove_repeats
from adrlens.llm.tables import free_name
from adrlens.session import stored
from adrlens.sources.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model takes for prose. Null and empty texts stay: they have nothing to reject."""
    score = free_name(docs, "score")
    scored = score_quality(docs, fit_quality(docs), score)
    return scored.where((F.col(score) >= 0.5) | ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id of each group of near-duplicates. Rows without an id stay; rows that share one stay or go together."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> group_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those of which nothing is left go.

    A text that loses nothing stays as it was; ``n_chars`` follows the text.
    """
    cut = remove_repeats(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"))
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("kept_text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.where(~changed | (F.col("n_removed") < F.col("n_words"))).select([new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: blocks of words by shard and slot, with the documents that they come from."""
    return mix_documents(docs)


STAGES = [
    ("quality", keep_prose),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
