"""Reading parsers and the quality threshold rules, as native column expressions.

A reading is text with a unit: ``62 kbps``, ``48 ms``, ``24 fps``, ``0.3%``. Parsing stays in
the JVM (regular expressions and casts), so scoring runs inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Processor-usage metric keys that are skipped before scoring.
SKIPPED_CPU_KEYS = (
    "cpu_usage_app_min_cpu_usage",
    "cpu_usage_app_avg_cpu_usage",
    "cpu_usage_app_max_cpu_usage",
    "cpu_usage_system_max_cpu_usage",
)

# Share of bad readings above which a series counts as poor (inclusive for jitter).
POOR_RATIO = 0.4

_PERCENT_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"
_WHOLE_NUMBER = r"^[+-]?\d+$"
_EDGE_SPACE = r"^\s+|\s+$"


@dataclass(frozen=True)
class Rule:
    """A bad-reading rule: applies to keys containing every text in ``contains``."""

    name: str
    contains: tuple[str, ...]
    op: str  # '>' bad above the threshold, '<' bad below it
    threshold: float
    inclusive_poor: bool = False

    def matches(self, key: Column) -> Column:
        cond = F.lit(True)
        for part in self.contains:
            cond = cond & key.contains(part)
        return cond

    def is_bad(self, value: Column) -> Column:
        return value > F.lit(self.threshold) if self.op == ">" else value < F.lit(self.threshold)


# Default scoring rules, first match by case-sensitive substring of the metric key:
# packet loss over 4%, audio bitrate under 40 kbps, video bitrate under 400 kbps,
# latency over 100 ms, jitter over 60 ms (poor at a ratio of 0.4 or more), frame rate under 18.
SERIES_RULES = (
    Rule("loss", ("_loss",), ">", 4.0),
    Rule("audio_bitrate", ("audio", "bitrate"), "<", 40),
    Rule("video_bitrate", ("video", "bitrate"), "<", 400),
    Rule("latency", ("latency",), ">", 100),
    Rule("jitter", ("jitter",), ">", 60, inclusive_poor=True),
    Rule("framerate", ("framerate",), "<", 18),
)

# Optional processor-usage rules: peak usage over 70%, any other usage over 25%.
CPU_RULES = (
    Rule("cpu_peak", ("cpu", "max"), ">", 70),
    Rule("cpu_other", ("cpu",), ">", 25),
)

# Optional frame-rate rule for the spelling ``frame_rate`` used by the landed data.
FRAME_RATE_RULES = (Rule("frame_rate", ("frame_rate",), "<", 18),)

# The service's recommended ranges, for comparison with the thresholds in use: packet loss over 5%, audio
# bitrate under 60 kbps, video bitrate under 600 kbps, latency over 150 ms, jitter over 40 ms.
RECOMMENDED_RULES = (
    Rule("loss", ("_loss",), ">", 5.0),
    Rule("audio_bitrate", ("audio", "bitrate"), "<", 60),
    Rule("video_bitrate", ("video", "bitrate"), "<", 600),
    Rule("latency", ("latency",), ">", 150),
    Rule("jitter", ("jitter",), ">", 40, inclusive_poor=True),
    Rule("framerate", ("framerate",), "<", 18),
)


def rule_index(key: Column, rules=SERIES_RULES) -> Column:
    """0-based index of the first rule matching ``key``; null when none matches."""
    expr = None
    for i, rule in enumerate(rules):
        expr = F.when(rule.matches(key), F.lit(i)) if expr is None else expr.when(
            rule.matches(key), F.lit(i)
        )
    return expr.otherwise(F.lit(None).cast("int"))


def poor_inclusive(key: Column, rules=SERIES_RULES) -> Column:
    """Whether the matched rule calls a series poor at exactly the cut-off ratio."""
    expr = None
    for rule in rules:
        cond = rule.matches(key)
        val = F.lit(rule.inclusive_poor)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.otherwise(F.lit(False))


def round_2(x: Column) -> Column:
    """Round a double to 2 places, ties to even on the scaled value (``rint(x * 100) / 100``)."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def trim_space(text: Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def reading_parts(raw: Column, lenient: bool = False) -> dict[str, Column]:
    """Parse a reading into ``number`` text, ``unit`` and ``valid``.

    Percent readings end with ``%`` and hold a decimal number; other readings are a whole
    number, white space, then the unit. Anything else is invalid (``27.5 kbps``, ``abc``).
    With ``lenient`` the unit readings may hold a decimal number too (``27.5 kbps``).
    """
    text = trim_space(raw)
    is_pct = text.endswith("%")
    parts = F.split(text, r"\s+")
    first = F.get(parts, 0)
    pct_number = F.regexp_replace(text, "%$", "")
    pct_ok = is_pct & pct_number.rlike(_PERCENT_NUMBER)
    unit_ok = (~is_pct) & first.rlike(_PERCENT_NUMBER if lenient else _WHOLE_NUMBER)
    valid = F.coalesce(pct_ok | unit_ok, F.lit(False))
    number = F.when(pct_ok, pct_number).when(unit_ok, first)
    unit = F.when(pct_ok, F.lit("%")).when(unit_ok, F.get(parts, 1))
    return {"number": number, "unit": unit, "valid": valid}


def reading_value(number_text: Column) -> Column:
    """Numeric value of validated number text, as a double."""
    return number_text.try_cast("double")


def reading_decimal(number_text: Column) -> Column:
    """Numeric value of validated number text, as an exact decimal for order-free sums."""
    return number_text.try_cast("decimal(20,6)")


def first_rule(key: str, rules=SERIES_RULES) -> Rule | None:
    """The first rule matching a metric key known when the plan is built (for fixed column sets)."""
    for rule in rules:
        if all(part in key for part in rule.contains):
            return rule
    return None


def is_default_scored_key(key: str) -> bool:
    """Whether the default rules score this key (processor keys and resolutions excluded)."""
    return key not in SKIPPED_CPU_KEYS and "resolution" not in key and first_rule(key) is not None


RULE_SETS = {"default": SERIES_RULES, "cpu": CPU_RULES, "frame": FRAME_RATE_RULES}


def key_bounds(key: str, rules=SERIES_RULES) -> tuple[float | None, float | None]:
    """(lower, upper) bound of the first rule matching ``key``: bad below lower or above upper."""
    rule = first_rule(key, rules)
    if rule is None:
        return None, None
    return (rule.threshold, None) if rule.op == "<" else (None, rule.threshold)


def bound_columns(key: Column, rule_sets=RULE_SETS) -> list:
    """Bounds of every rule set for keys known only at run time, as column expressions."""
    cols = []
    for name, rules in rule_sets.items():
        lo = hi = None
        for rule in rules:
            cond = rule.matches(key)
            lo_val = F.lit(rule.threshold if rule.op == "<" else None).cast("double")
            hi_val = F.lit(rule.threshold if rule.op == ">" else None).cast("double")
            lo = F.when(cond, lo_val) if lo is None else lo.when(cond, lo_val)
            hi = F.when(cond, hi_val) if hi is None else hi.when(cond, hi_val)
        cols.append(lo.alias(f"lo_{name}"))
        cols.append(hi.alias(f"hi_{name}"))
    return cols


def breaks_bounds(value: Column, lo: Column, hi: Column) -> Column:
    """True when ``value`` is below ``lo`` or above ``hi`` (a null bound never breaks)."""
    return F.coalesce(value < lo, F.lit(False)) | F.coalesce(value > hi, F.lit(False))
