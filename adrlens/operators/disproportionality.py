"""Disproportionality statistics per drug and reaction pair.

Counts come from one grouped count per (drug, reaction), checkpointed to
the shared folder so the reports are scanned once. The drug and reaction
margins and the grand total are rolled up from those pair counts. Margins
are joined back on their key; adaptive execution broadcasts a margin only
when its measured size is under the broadcast threshold and otherwise
keeps a shuffle join.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrlens.functions.dates import receive_day
from adrlens.session import new_run_folder, stored

# Smallest pair count reported by the PRR / ROR table.
MIN_PAIR_REPORTS = 3


def _pair_counts(raw: DataFrame) -> DataFrame:
    rows = raw.where(
        F.col("report_id").isNotNull()
        & F.col("suspect_drug").isNotNull()
        & F.col("primary_reaction").isNotNull()
    )
    return rows.groupBy(
        F.col("suspect_drug").alias("drug_name"), F.col("primary_reaction").alias("adverse_event")
    ).agg(F.count(F.lit(1)).alias("a"))


def drug_quarterly_signal_changes(raw: DataFrame) -> DataFrame:
    """PRR of each drug and reaction pair by receipt quarter, and the quarter in which the pair first was a signal.

    Each quarter is compared within itself. A pair is a signal with at least
    ``SIGNAL_MIN_REPORTS`` reports and a PRR surely above 1 (the lower end of
    its 95% interval), or when only this drug has the reaction and the quarter
    has other reports. Reports without a readable receipt date are left out.
    """
    day = receive_day("receive_date")
    quarter = F.format_string("%04d-Q%d", F.year(day), F.quarter(day))
    reports = raw.where("report_id IS NOT NULL AND suspect_drug IS NOT NULL AND primary_reaction IS NOT NULL").where(day.isNotNull())
    counts = reports.groupBy(
        F.col("suspect_drug").alias("drug_name"),
        F.col("primary_reaction").alias("adverse_event"),
        quarter.alias("receipt_quarter"),
    ).agg(F.count(F.lit(1)).alias("num_reports"))
    path = new_run_folder(raw.sparkSession, "quarterly-pairs")
    counts.write.parquet(path)
    counts = raw.sparkSession.read.schema(counts.schema).parquet(path)
    for name, keys in {
        "drug": ["drug_name", "receipt_quarter"], "event": ["adverse_event", "receipt_quarter"], "all": ["receipt_quarter"]
    }.items():
        counts = counts.join(counts.groupBy(*keys).agg(F.sum("num_reports").cast("double").alias(f"_{name}")), keys)

    a = F.col("num_reports").cast("double")
    c, others = F.col("_event") - a, F.col("_all") - F.col("_drug")
    prr = F.when(c > 0, (a / F.col("_drug")) / F.try_divide(c, others))
    error = F.sqrt(1 / a - 1 / F.col("_drug") + F.try_divide(F.lit(1.0), c) - F.try_divide(F.lit(1.0), others))
    scored = counts.withColumn("prr", prr).withColumn("prr_lower", F.col("prr") * F.exp(-1.96 * error))
    only_here = (c == 0) & (others > 0)
    signal = (a >= SIGNAL_MIN_REPORTS) & (only_here | F.coalesce(F.col("prr_lower") > 1, F.lit(False)))
    pair = Window.partitionBy("drug_name", "adverse_event")
    return scored.withColumn("is_signal", signal).select(
        "drug_name", "adverse_event", "receipt_quarter", "num_reports", "prr", "prr_lower", "is_signal",
        F.min(F.when(F.col("is_signal"), F.col("receipt_quarter"))).over(pair).alias("first_signal_quarter"),
    )


def _with_margins(pairs: DataFrame) -> DataFrame:
    path = new_run_folder(pairs.sparkSession, "pair-counts")
    pairs.write.parquet(path)
    pairs = pairs.sparkSession.read.schema(pairs.schema).parquet(path)
    drug_totals = pairs.groupBy("drug_name").agg(F.sum("a").alias("drug_total"))
    event_totals = pairs.groupBy("adverse_event").agg(F.sum("a").alias("event_total"))
    total = pairs.agg(F.coalesce(F.sum("a"), F.lit(0))).first()[0]
    return (
        pairs.join(drug_totals, "drug_name")
        .join(event_totals, "adverse_event")
        .withColumn("n_total", F.lit(total).cast("long"))
    )


def disproportionality_prr_ror(raw: DataFrame, min_reports: int = MIN_PAIR_REPORTS) -> DataFrame:
    """Proportional reporting ratio and reporting odds ratio per pair.

    From the two-by-two table of rows with the drug / other drugs against
    the reaction / other reactions: ``prr = (a/(a+b)) / (c/(c+d))`` and
    ``ror = (a*d) / (b*c)``; a zero divisor gives NULL.
    """
    m = _with_margins(_pair_counts(raw))
    a = F.col("a")
    b = F.col("drug_total") - a
    c = F.col("event_total") - a
    d = F.col("n_total") - F.col("drug_total") - F.col("event_total") + a
    t = m.select(
        "drug_name",
        "adverse_event",
        a.alias("a"),
        b.alias("b"),
        c.alias("c"),
        d.cast("long").alias("d"),
    ).where(F.col("a") >= F.lit(min_reports))
    def dbl(name: str) -> Column:
        return F.col(name).cast("double")

    prr = F.try_divide(
        F.try_divide(dbl("a"), dbl("a") + dbl("b")), F.try_divide(dbl("c"), dbl("c") + dbl("d"))
    )
    ror = F.try_divide(dbl("a") * dbl("d"), dbl("b") * dbl("c"))
    return t.select("drug_name", "adverse_event", "a", "b", "c", "d", prr.alias("prr"), ror.alias("ror"))


def age_sex_adjusted_signals(raw: DataFrame, min_reports: int = MIN_PAIR_REPORTS) -> DataFrame:
    """Reporting odds ratio per pair, plain and adjusted for age group and sex (Mantel-Haenszel).

    The adjusted ratio compares reports within each combination of age group
    and sex only, so a drug given mostly to the old is not blamed for what the
    old report anyway. A missing age group or sex is a value of its own; a
    ratio with a zero divisor is NULL.
    """
    reports = raw.where("report_id IS NOT NULL AND suspect_drug IS NOT NULL AND primary_reaction IS NOT NULL")
    cells = stored(
        reports.groupBy(
            F.col("suspect_drug").alias("drug_name"),
            F.col("primary_reaction").alias("adverse_event"),
            F.to_json(F.struct("age_group", "patient_sex")).alias("stratum"),
        ).agg(F.count("*").alias("both")),
        "age-sex-cells",
    )
    pairs = _with_margins(cells.groupBy("drug_name", "adverse_event").agg(F.sum("both").alias("a"))).where(F.col("a") >= min_reports)
    # Where the drug has no reports, a and b are 0 and the stratum adds nothing.
    grid = (
        pairs.join(cells.groupBy("drug_name", "stratum").agg(F.sum("both").alias("drug")), "drug_name")
        .join(cells.groupBy("stratum").agg(F.sum("both").alias("n")), "stratum")
        .join(cells.groupBy("adverse_event", "stratum").agg(F.sum("both").alias("event")), ["adverse_event", "stratum"], "left")
        .join(cells, ["drug_name", "adverse_event", "stratum"], "left")
        .fillna(0, ["event", "both"])
    )
    together = F.col("both").cast("double") * (F.col("n") - F.col("drug") - F.col("event") + F.col("both"))
    apart = (F.col("drug") - F.col("both")).cast("double") * (F.col("event") - F.col("both"))
    sums = grid.groupBy("drug_name", "adverse_event", "a", "drug_total", "event_total", "n_total").agg(
        F.sum(together / F.col("n")).alias("together"), F.sum(apart / F.col("n")).alias("apart")
    )
    a = F.col("a").cast("double")
    neither = F.col("n_total") - F.col("drug_total") - F.col("event_total") + a
    return sums.select(
        "drug_name",
        "adverse_event",
        F.col("a").alias("num_reports"),
        F.try_divide(a * neither, (F.col("drug_total") - a) * (F.col("event_total") - a)).alias("ror"),
        F.try_divide("together", "apart").alias("adjusted_ror"),
    )


def _digamma(x: Column) -> Column:
    """Digamma for positive x: shift up by six, then the asymptotic series."""
    shift = None
    for k in range(6):
        term = F.lit(1.0) / (x + F.lit(float(k)))
        shift = term if shift is None else shift + term
    y = x + F.lit(6.0)
    y2 = y * y
    series = (
        F.log(y)
        - F.lit(0.5) / y
        - F.lit(1.0 / 12) / y2
        + F.lit(1.0 / 120) / (y2 * y2)
        - F.lit(1.0 / 252) / (y2 * y2 * y2)
    )
    return series - shift


def fit_gamma_prior(pairs: DataFrame) -> tuple[float, float]:
    """Moment fit of a gamma prior (alpha, beta) on the observed-to-expected ratios.

    With ``n ~ Poisson(expected * lambda)`` and ``lambda ~ Gamma(alpha, beta)``:
    the prior mean is ``sum(n) / sum(expected)``, and the prior variance is
    ``sum((n - expected * mean)^2 - expected * mean) / sum(expected^2)``,
    which removes the Poisson noise and weights well-supported pairs more.
    The variance is floored so the prior stays proper. One aggregate.
    """
    sums = pairs.agg(
        F.sum("n").alias("sn"),
        F.sum("expected").alias("se"),
        F.sum(F.col("expected") * F.col("expected")).alias("se2"),
    ).first()
    if not sums["se"]:
        return 1.0, 1.0
    mu = max(float(sums["sn"]) / float(sums["se"]), 1e-6)
    spread = pairs.agg(
        F.sum(F.pow(F.col("n") - F.col("expected") * F.lit(mu), 2) - F.col("expected") * F.lit(mu))
    ).first()[0]
    prior_var = max(float(spread or 0.0) / float(sums["se2"]), 1e-3 * mu * mu)
    return mu * mu / prior_var, mu / prior_var


def ebgm_shrinkage_signals(raw: DataFrame, quantile_z: float = -1.6448536269514722) -> DataFrame:
    """Empirical Bayes geometric mean (EBGM) per drug and reaction pair.

    Observed pair counts ``n`` are compared with ``expected = drug_total *
    event_total / N``. A single gamma prior on the observed-to-expected
    ratio is fitted by the method of moments over all pairs (Poisson noise
    removed from the variance), and each pair's ratio is shrunk to its
    posterior ``Gamma(alpha + n, beta + expected)``: ``ebgm`` is the
    posterior geometric mean and ``eb05`` its lower 5% quantile (Wilson-
    Hilferty approximation). Small counts are pulled toward the prior mean,
    so a pair seen twice no longer outranks a well-supported one.
    """
    m = _with_margins(_pair_counts(raw))
    expected = F.col("drug_total").cast("double") * F.col("event_total").cast("double") / F.col(
        "n_total"
    ).cast("double")
    pairs = m.select(
        "drug_name",
        "adverse_event",
        F.col("a").alias("n"),
        expected.alias("expected"),
    ).withColumn("ratio", F.col("n") / F.col("expected"))
    alpha, beta = fit_gamma_prior(pairs)
    post_a = F.lit(alpha) + F.col("n")
    post_b = F.lit(beta) + F.col("expected")
    ebgm = F.exp(_digamma(post_a) - F.log(post_b))
    wh = F.lit(1.0) - F.lit(1.0) / (F.lit(9.0) * post_a) + F.lit(quantile_z) * F.sqrt(
        F.lit(1.0) / (F.lit(9.0) * post_a)
    )
    eb05 = (post_a / post_b) * F.pow(F.greatest(wh, F.lit(0.0)), F.lit(3.0))
    return pairs.select(
        "drug_name",
        "adverse_event",
        "n",
        "expected",
        F.col("ratio").alias("observed_to_expected"),
        ebgm.alias("ebgm"),
        eb05.alias("eb05"),
    )




# Screening thresholds of the classic PRR signal rule: at least 3 reports,
# PRR of at least 2 and a chi-square of at least 4.
SIGNAL_MIN_REPORTS = 3
SIGNAL_MIN_PRR = 2.0
SIGNAL_MIN_CHI_SQUARE = 4.0


def prr_signal_criteria(raw: DataFrame) -> DataFrame:
    """PRR with its 95% confidence interval, Yates-corrected chi-square and
    the screening flag, per drug and reaction pair with at least 3 reports.

    ``prr_lower95`` and ``prr_upper95`` use the log-normal interval
    ``exp(ln(prr) -/+ 1.96 * sqrt(1/a - 1/(a+b) + 1/c - 1/(c+d)))``. The
    chi-square is the Yates-corrected statistic of the two-by-two table.
    ``is_signal`` is true when a >= 3, PRR >= 2 and chi-square >= 4.
    Undefined values (a zero cell in a divisor) are NULL. A reaction that is
    reported with no other drug has no PRR, as it is beyond any ratio; its
    chi-square alone decides.
    """
    t = disproportionality_prr_ror(raw, SIGNAL_MIN_REPORTS)

    def dbl(name: str) -> Column:
        return F.col(name).cast("double")

    a, b, c, d = dbl("a"), dbl("b"), dbl("c"), dbl("d")
    n = a + b + c + d
    se = F.sqrt(
        F.try_divide(F.lit(1.0), a) - F.try_divide(F.lit(1.0), a + b)
        + F.try_divide(F.lit(1.0), c) - F.try_divide(F.lit(1.0), c + d)
    )
    log_prr = F.when(F.col("prr") > 0, F.log(F.col("prr")))
    yates = F.pow(F.greatest(F.abs(a * d - b * c) - n / F.lit(2.0), F.lit(0.0)), 2) * n
    chi = F.try_divide(yates, (a + b) * (c + d) * (a + c) * (b + d))
    out = t.select(
        "drug_name",
        "adverse_event",
        "a",
        "prr",
        F.exp(log_prr - F.lit(1.96) * se).alias("prr_lower95"),
        F.exp(log_prr + F.lit(1.96) * se).alias("prr_upper95"),
        chi.alias("chi_square"),
    )
    flag = (
        (F.col("a") >= SIGNAL_MIN_REPORTS)
        & (F.col("prr").isNull() | (F.col("prr") >= SIGNAL_MIN_PRR))
        & (F.col("chi_square") >= SIGNAL_MIN_CHI_SQUARE)
    )
    return out.withColumn("is_signal", F.coalesce(flag, F.lit(False)))
