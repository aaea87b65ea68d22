"""Clinical rules as Spark column expressions.

Every rule here is a plain `Column` so that it stays inside whole-stage code
generation: no Python runs per reading. Thresholds live in frozen dataclasses
whose defaults are the pipeline's published values; callers may pass others.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.numeric import round_half_up_ratio, to_units

VITALS = ("heart_rate", "systolic_bp", "diastolic_bp", "spo2", "temperature", "respiratory_rate")

# Decimals each vital carries in the source feeds (temperature two, the rest one).
VITAL_SCALE = {
    "heart_rate": 1,
    "systolic_bp": 1,
    "diastolic_bp": 1,
    "spo2": 1,
    "temperature": 2,
    "respiratory_rate": 1,
}


@dataclass(frozen=True)
class VitalRanges:
    """Inclusive plausibility bounds per vital."""

    bounds: dict = field(default_factory=dict)

    def passes(self) -> Column:
        """True when every vital is non-null, not NaN and inside its bounds."""
        checks = [
            F.col(v).isNotNull() & ~F.isnan(v) & F.col(v).between(lo, hi)
            for v, (lo, hi) in self.bounds.items()
        ]
        return reduce(lambda a, b: a & b, checks)


# Plausibility bounds of silver cleaning: HR, SBP, DBP, SpO2, temperature, RR.
SILVER_RANGES = VitalRanges(
    {
        "heart_rate": (20, 250),
        "systolic_bp": (50, 300),
        "diastolic_bp": (20, 200),
        "spo2": (50, 100),
        "temperature": (30, 45),
        "respiratory_rate": (4, 60),
    }
)

# Stricter bounds used for the extended per-patient profile.
STRICT_RANGES = VitalRanges(
    {
        "heart_rate": (30, 220),
        "systolic_bp": (60, 250),
        "diastolic_bp": (30, 150),
        "spo2": (50, 100),
        "temperature": (34, 42),
        "respiratory_rate": (5, 60),
    }
)


def any_vital_missing(vitals=VITALS) -> Column:
    """True when any vital is null or NaN."""
    return reduce(lambda a, b: a | b, [F.col(v).isNull() | F.isnan(v) for v in vitals])


@dataclass(frozen=True)
class RiskLadders:
    """Three first-match ladders, in tenths of a point.

    Each entry is (operator, threshold, tenths); the first satisfied entry
    scores, otherwise the ladder scores 0.
    """

    heart_rate: tuple = ((">", 150, 3), (">", 120, 2), (">", 100, 1), ("<", 50, 2))
    systolic_bp: tuple = ((">", 180, 3), (">", 160, 2), (">", 140, 1), ("<", 80, 3))
    spo2: tuple = (("<", 85, 4), ("<", 90, 3), ("<", 94, 1))


def _ladder(col: str, steps) -> Column:
    expr = None
    for op, threshold, tenths in steps:
        cond = F.col(col) > threshold if op == ">" else F.col(col) < threshold
        expr = F.when(cond, tenths) if expr is None else expr.when(cond, tenths)
    return expr.otherwise(0)


def risk_score(ladders: RiskLadders = RiskLadders()) -> Column:
    """0-1 risk score: the ladders summed in integer tenths, divided once."""
    tenths = (
        _ladder("heart_rate", ladders.heart_rate)
        + _ladder("systolic_bp", ladders.systolic_bp)
        + _ladder("spo2", ladders.spo2)
    )
    return (tenths / F.lit(10.0)).cast("double")


def risk_level(score: Column | str = "risk_score") -> Column:
    """Critical at 0.5 and above, Warning at 0.2 and above, else Normal."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= 0.5, "Critical").when(s >= 0.2, "Warning").otherwise("Normal")


def computed_severity_index() -> Column:
    """0-100 severity from HR, SpO2, temperature and RR, rounded half up to 1 decimal.

    0.25*(HR-100) + 1.5*(95-SpO2) + 2*(temp-37.5) + 0.75*(RR-20), each term
    floored at 0 and the total capped at 100. Exact for vitals of up to six decimals: summed in quarters of a millionth.
    """
    hr, sp, tp, rr = (to_units(v, 6) for v in ("heart_rate", "spo2", "temperature", "respiratory_rate"))
    one = 10**6
    terms = [1 * (hr - 100 * one), 6 * (95 * one - sp), 8 * (tp - 75 * one // 2), 3 * (rr - 20 * one)]
    total = reduce(lambda a, b: a + b, [F.greatest(t, F.lit(0)) for t in terms])
    capped = F.least(total, F.lit(400 * one)).cast("bigint")
    return round_half_up_ratio(capped, F.lit(4 * one).cast("bigint"), 1)


def severity_band(score: Column | str = "severity_index") -> Column:
    """Right-closed bands: (-1,20] LOW, (20,40] MODERATE, (40,60] HIGH, (60,200] CRITICAL."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when((s > -1) & (s <= 20), "LOW")
        .when((s > 20) & (s <= 40), "MODERATE")
        .when((s > 40) & (s <= 60), "HIGH")
        .when((s > 60) & (s <= 200), "CRITICAL")
    )


SEVERITY_BANDS = ("LOW", "MODERATE", "HIGH", "CRITICAL")


@dataclass(frozen=True)
class AlertThresholds:
    """A reading alerts when SpO2 is below, or HR, temperature or RR above, these."""

    spo2_below: float = 90
    heart_rate_above: float = 120
    temperature_above: float = 38.5
    respiratory_rate_above: float = 25


def alert_conditions(t: AlertThresholds = AlertThresholds()) -> list[tuple[str, Column]]:
    """(vital name, breach condition) in reporting order."""
    return [
        ("spo2", F.col("spo2") < t.spo2_below),
        ("heart_rate", F.col("heart_rate") > t.heart_rate_above),
        ("temperature", F.col("temperature") > t.temperature_above),
        ("respiratory_rate", F.col("respiratory_rate") > t.respiratory_rate_above),
    ]


def alert_flag(t: AlertThresholds = AlertThresholds()) -> Column:
    conds = [c for _, c in alert_conditions(t)]
    return F.coalesce(reduce(lambda a, b: a | b, conds), F.lit(False))


def alert_reasons(t: AlertThresholds = AlertThresholds()) -> Column:
    """Names of the breached thresholds, in reporting order."""
    parts = [F.when(c, F.lit(name)) for name, c in alert_conditions(t)]
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


@dataclass(frozen=True)
class UrgencyThresholds:
    critical_above: float = 0.8
    warning_above: float = 0.5


def urgency_level(similarity: Column | str, t: UrgencyThresholds = UrgencyThresholds()) -> Column:
    """CRITICAL above 0.8, WARNING above 0.5, else STABLE; null similarity stays null."""
    s = F.col(similarity) if isinstance(similarity, str) else similarity
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s > t.critical_above, "CRITICAL")
        .when(s > t.warning_above, "WARNING")
        .otherwise("STABLE")
    )
