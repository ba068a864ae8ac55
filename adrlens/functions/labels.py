"""Severity, outcome and score expressions.

Severity and the seriousness score are independent: the label follows the
raw ``serious`` answer, the score follows the four criteria flags, so a
severe report may score 0 and a non-severe one may score above 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEVERE = "Severe"
NON_SEVERE = "Non-Severe"
RECOVERED = "Recovered"
NOT_RECOVERED = "Not Recovered"

# The answer that marks a report severe; compared exactly, so 'yes',
# ' Yes', 'Y' and NULL are not severe.
SEVERE_ANSWER = "Yes"

# Points each seriousness criterion adds to the 0-10 score.
SCORE_WEIGHTS = (
    ("is_fatal", 4),
    ("is_life_threat", 3),
    ("is_hospitalized", 2),
    ("is_disabling", 1),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_severe(serious: str | Column = "serious") -> Column:
    """True when the raw answer is exactly 'Yes'; false otherwise, NULL included."""
    return F.coalesce(_col(serious) == F.lit(SEVERE_ANSWER), F.lit(False))


def severity_label(serious: str | Column = "serious") -> Column:
    """'Severe' for an exact 'Yes', else 'Non-Severe' (never NULL)."""
    return F.when(is_severe(serious), F.lit(SEVERE)).otherwise(F.lit(NON_SEVERE))


def outcome_label(recovered: str | Column = "patient_recovered") -> Column:
    """'Recovered' when the flag is true, else 'Not Recovered' (NULL included)."""
    return F.when(_col(recovered), F.lit(RECOVERED)).otherwise(F.lit(NOT_RECOVERED))


def seriousness_score() -> Column:
    """Weighted sum of the four criteria flags as a double from 0 to 10.

    A NULL flag adds nothing, so the score is never NULL.
    """
    total = None
    for flag, weight in SCORE_WEIGHTS:
        term = F.when(F.col(flag), F.lit(weight)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total.cast("double")


def report_month(date: str | Column = "receive_date") -> Column:
    """First seven characters of the receipt date, taken as text.

    No date parsing: '2020-03-15' gives '2020-03', '20200315' gives
    '2020031', a shorter value is kept whole and NULL stays NULL.
    """
    return F.substring(_col(date), 1, 7)


def weighted_score(
    volume: str | Column, severity: str | Column, w_volume: float, w_severity: float
) -> Column:
    """``volume * w_volume + severity * w_severity``, unscaled and unrounded."""
    return _col(volume) * F.lit(float(w_volume)) + _col(severity) * F.lit(float(w_severity))
