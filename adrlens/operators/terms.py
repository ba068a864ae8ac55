"""Analyses over every listed reaction term, not just the primary one.

Term lists are split with Spark's array functions. Repeats within a row
are resolved inside the row (``array_distinct``) before exploding, so the
only shuffle is the final grouped count, combined partially per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrlens.functions.terms import reaction_terms
from adrlens.session import stored

#: A syndrome is listed whole on at least this share of the rows with reactions.
SYNDROME_SHARE = 0.005


def reaction_term_frequency(raw: DataFrame) -> DataFrame:
    """Mentions and rows per listed reaction term, most mentioned first."""
    terms = raw.where(F.col("reactions").isNotNull()).select(reaction_terms("reactions").alias("terms"))
    per_row = terms.select(
        F.explode(
            F.transform(
                F.array_distinct("terms"),
                lambda t: F.struct(
                    t.alias("term"),
                    F.size(F.filter(F.col("terms"), lambda x: x == t)).alias("mentions"),
                ),
            )
        ).alias("m")
    )
    freq = per_row.groupBy(F.col("m.term").alias("reaction_term")).agg(
        F.sum(F.col("m.mentions").cast("long")).alias("num_mentions"),
        F.count(F.lit(1)).alias("num_rows"),
    )
    return freq.orderBy(F.col("num_mentions").desc(), F.col("reaction_term").asc())


def drug_reaction_term_counts(raw: DataFrame) -> DataFrame:
    """Reports per drug and listed reaction term (each term once per row)."""
    listed = raw.where(F.col("report_id").isNotNull() & F.col("reactions").isNotNull()).select(
        F.col("suspect_drug").alias("drug_name"),
        F.explode(F.array_distinct(reaction_terms("reactions"))).alias("reaction_term"),
    )
    return listed.groupBy("drug_name", "reaction_term").agg(F.count(F.lit(1)).alias("num_reports"))


def reaction_term_pairs(raw: DataFrame) -> DataFrame:
    """Rows listing each unordered pair of different terms together.

    Pairs are formed inside each row from its own sorted distinct terms,
    so the work per row is bounded by that row's list.
    """
    terms = raw.where(F.col("reactions").isNotNull()).select(
        F.array_sort(F.array_distinct(reaction_terms("reactions"))).alias("t")
    )
    pairs = terms.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("t"),
                    lambda x, i: F.transform(
                        F.slice(F.col("t"), i + 2, F.greatest(F.size("t") - i - 1, F.lit(0))),
                        lambda y: F.struct(x.alias("term_a"), y.alias("term_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.term_a").alias("term_a"), F.col("p.term_b").alias("term_b")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )


def reaction_syndromes(raw: DataFrame, min_share: float = SYNDROME_SHARE) -> DataFrame:
    """Sets of three or more terms that at least ``min_share`` of the rows with reactions list together.

    ``lift`` compares that with what chance would bring if the terms had
    nothing to do with one another: above 1, they come together more often.
    """
    rows = raw.where("reactions IS NOT NULL").select(F.array_distinct(reaction_terms("reactions")).alias("terms"))
    total = rows.count()
    if total == 0:
        return raw.sparkSession.createDataFrame([], "reaction_terms string, num_terms int, num_rows long, lift double")
    terms = rows.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    shares = stored(terms.where(F.col("n") >= min_share * total).select("term", (F.col("n") / total).alias("share")), "term-shares")
    listed = stored(rows.where(F.size("terms") > 2).select(F.sort_array("terms").alias("terms")), "term-rows")
    large = frequent_sets(listed, min_share * total).where(F.size("items") > 2)
    return (
        large.withColumn("term", F.explode("items"))
        .join(shares, "term")
        .groupBy("items", "freq")
        .agg(F.product("share").alias("by_chance"))
        .select(
            F.array_join("items", ", ").alias("reaction_terms"), F.size("items").alias("num_terms"), F.col("freq").alias("num_rows"),
            (F.col("freq") / total / F.col("by_chance")).alias("lift"),
        )
    )


def frequent_sets(rows: DataFrame, least: float) -> DataFrame:
    """Each set of terms (``items``, sorted) that at least ``least`` rows list whole, and their number (``freq``).

    ``rows`` has sorted lists of different ``terms``. Sets grow by one term a
    pass, and only those that are frequent grow on. Each task counts the sets
    of its own rows first, so only counts are shuffled, however many rows there are.
    """
    found = None
    sets = rows.select("terms", F.array().cast("array<string>").alias("items"), F.lit(0).alias("next"))
    while True:
        later = F.slice("terms", F.col("next") + 1, F.size("terms"))
        grown = sets.select("terms", "items", "next", F.posexplode(later).alias("step", "term")).select(
            "terms", F.concat("items", F.array("term")).alias("items"), (F.col("next") + F.col("step") + 1).alias("next")
        )
        frequent = stored(grown.groupBy("items").agg(F.count("*").alias("freq")).where(F.col("freq") >= least), "term-sets")
        found = frequent if found is None else found.union(frequent)
        if frequent.isEmpty():
            return found
        sets = grown.where(F.col("next") < F.size("terms")).join(F.broadcast(frequent.select("items")), "items", "left_semi")
