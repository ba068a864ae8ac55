"""Column expressions shared by the operators (all built-in Spark functions)."""

from adrlens.functions.labels import (
    SEVERE,
    NON_SEVERE,
    RECOVERED,
    NOT_RECOVERED,
    is_severe,
    outcome_label,
    report_month,
    seriousness_score,
    severity_label,
    weighted_score,
)
from adrlens.functions.terms import reaction_terms

__all__ = [
    "SEVERE",
    "NON_SEVERE",
    "RECOVERED",
    "NOT_RECOVERED",
    "is_severe",
    "outcome_label",
    "report_month",
    "seriousness_score",
    "severity_label",
    "weighted_score",
    "reaction_terms",
]
