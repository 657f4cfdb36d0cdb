"""Column expressions every job agrees on.

These encode the cleaning rules of the exported tables once: how statuses,
stages and segments are normalised, what a finite metric value is, how a null
step is read, and how time differences are taken.  All are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run statuses after which a run never returns to RUNNING.
ENDED_STATUSES = ("FINISHED", "FAILED", "KILLED")

# Registry stages, in the order in which changes sharing one instant apply.
STAGE_ORDER = ("Staging", "Production", "Archived")

# Metric keys containing one of these words are better when lower.
LOWER_IS_BETTER_WORDS = ("loss", "rmse", "mae")

# Characters stripped from both ends of free-text values.
BLANKS = " \t\n\r"

# A decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Value without leading and trailing blanks."""
    return F.trim(col(c), F.lit(BLANKS))


def norm_status(c: str | Column = "status") -> Column:
    return F.upper(strip(c))


def is_ended(status: str | Column = "status") -> Column:
    return col(status).isin(*ENDED_STATUSES)


def norm_segment(c: str | Column = "segment") -> Column:
    """Segment trimmed and upper-cased; null stays null."""
    return F.upper(strip(c))


def segment_or_unknown(c: str | Column = "segment") -> Column:
    return F.coalesce(norm_segment(c), F.lit("UNKNOWN"))


def norm_stage(c: str | Column = "to_stage") -> Column:
    """Stage trimmed and capitalised: 'staging ' becomes 'Staging'."""
    return F.initcap(strip(c))


def stage_rank(stage: str | Column) -> Column:
    """Position of a stage in STAGE_ORDER, for ordering changes at one instant."""
    expr = F.lit(len(STAGE_ORDER))
    for i, s in reversed(list(enumerate(STAGE_ORDER))):
        expr = F.when(col(stage) == s, F.lit(i)).otherwise(expr)
    return expr


def step_or_zero(c: str | Column = "step") -> Column:
    """Training step with null read as 0, the tracking default."""
    return F.coalesce(col(c), F.lit(0).cast("bigint"))


def is_finite(c: str | Column = "value") -> Column:
    """True for a number that is neither NaN nor infinite (null for null)."""
    v = col(c)
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def finite_or_null(c: str | Column = "value") -> Column:
    return F.when(is_finite(c), col(c))


def is_infinite(c: str | Column = "value") -> Column:
    return F.abs(col(c)) == F.lit(float("inf"))


def lower_is_better(key: str | Column = "key") -> Column:
    k = col(key)
    expr = F.lit(False)
    for w in LOWER_IS_BETTER_WORDS:
        expr = expr | k.contains(w)
    return expr


def parse_number(c: str | Column) -> Column:
    """Text read as a decimal number, or null when the whole text is not one."""
    v = col(c)
    return F.when(v.rlike(NUMBER_PATTERN), v.cast("double"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from start to end, rounded down (towards minus infinity)."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))


def hours_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def day_of(c: str | Column) -> Column:
    return F.to_date(col(c))


def week_start(c: str | Column) -> Column:
    """Monday of the ISO week holding the timestamp."""
    return F.trunc(F.to_date(col(c)), "week")


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def hour_start(c: str | Column) -> Column:
    """Timestamp truncated to the hour, computed on the wall clock (no time zone)."""
    t = col(c)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def event_time(c: str | Column) -> Column:
    """A wall-clock timestamp_ntz as the TIMESTAMP instant of that wall clock in UTC.

    Streaming watermarks and windows need TIMESTAMP columns; this conversion
    does not depend on the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(micros_between(epoch, c))


def utc_day(c: str | Column) -> Column:
    """Calendar day (UTC) of a TIMESTAMP instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


__all__ = [
    "BLANKS",
    "ENDED_STATUSES",
    "LOWER_IS_BETTER_WORDS",
    "NUMBER_PATTERN",
    "STAGE_ORDER",
    "day_of",
    "event_time",
    "utc_day",
    "finite_or_null",
    "hour_start",
    "hours_between",
    "is_ended",
    "is_finite",
    "is_infinite",
    "lower_is_better",
    "micros_between",
    "month_start",
    "norm_segment",
    "norm_stage",
    "norm_status",
    "parse_number",
    "pearson",
    "safe_ratio",
    "seconds_between",
    "segment_or_unknown",
    "stage_rank",
    "step_or_zero",
    "strip",
    "week_start",
    "whole_seconds_between",
]


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation aggregate; null when fewer than two rows or a side is constant."""
    den = F.stddev_pop(col(x)) * F.stddev_pop(col(y))
    return F.when(den > 0, F.try_divide(F.covar_pop(col(x), col(y)), den))


def wall_clock(moment: dt.datetime) -> Column:
    """A zone-less instant as a literal; a plain ``F.lit`` would read it in the session's time zone."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def case_folded(c: str | Column) -> Column:
    """Text for comparisons that ignore case; unlike lower case alone, it also makes sharp s equal to ss."""
    return F.lower(F.upper(col(c)))
