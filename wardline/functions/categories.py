"""Business rules that derive categories from values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: (exclusive upper bound, label); ages at or above the last bound are '75+'.
AGE_BANDS = [(18, "0-17"), (35, "18-34"), (55, "35-54"), (75, "55-74")]

# Total ER wait bands: (inclusive upper bound in minutes, label).
WAIT_BANDS = [
    (30, "Fast (<=30 min)"),
    (120, "Moderate (31-120 min)"),
    (240, "Slow (121-240 min)"),
]
WAIT_ABOVE = "Critical (>240 min)"

# Triage targets for time to doctor, in minutes, per urgency level.
TRIAGE_TARGET_MIN = {"Critical": 0, "High": 15, "Medium": 30, "Low": 60}

# Risk tiers on a readmission probability: (inclusive lower bound, label).
RISK_TIERS = [(0.30, "High Risk"), (0.15, "Medium Risk")]
RISK_BELOW = "Low Risk"


def age_group(age: Column | str) -> Column:
    """'Unknown' for a null or negative age, else the band whose upper bound lies above it."""
    a = F.col(age) if isinstance(age, str) else age
    expr = F.when(a.isNull() | (a < 0), F.lit("Unknown"))
    for bound, label in AGE_BANDS:
        expr = expr.when(a < bound, F.lit(label))
    return expr.otherwise(F.lit("75+"))


def wait_category(minutes: Column | str) -> Column:
    """Band of a total wait; 'Unknown' when it is null."""
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    expr = F.when(m.isNull(), F.lit("Unknown"))
    for bound, label in WAIT_BANDS:
        expr = expr.when(m <= bound, F.lit(label))
    return expr.otherwise(F.lit(WAIT_ABOVE))


def benchmark_met(urgency: Column | str, minutes_to_doctor: Column | str) -> Column:
    """True when time to doctor is within the urgency's target; false for other urgency or null time."""
    u = F.col(urgency) if isinstance(urgency, str) else urgency
    t = F.col(minutes_to_doctor) if isinstance(minutes_to_doctor, str) else minutes_to_doctor
    targets = F.create_map(*[F.lit(x) for kv in TRIAGE_TARGET_MIN.items() for x in kv])
    return F.coalesce(t <= F.try_element_at(targets, u), F.lit(False))


def risk_tier(probability: Column | str) -> Column:
    """Tier of a readmission probability; null when the probability is null."""
    p = F.col(probability) if isinstance(probability, str) else probability
    expr = F.when(p.isNull(), F.lit(None).cast("string"))
    for bound, label in RISK_TIERS:
        expr = expr.when(p >= bound, F.lit(label))
    return expr.otherwise(F.lit(RISK_BELOW))
