"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    return F.col(f"`{name}`")


def trim_lower(c: Column) -> Column:
    """Outer spaces removed, lower-cased: the loose form used to compare names."""
    return F.lower(F.trim(c))


def full_name(first: Column, last: Column, middle: Column) -> Column:
    """First, last and middle name joined by single spaces, a null part counting
    as empty text, then outer spaces removed. A missing last name leaves two
    inner spaces, as the recruiting feed has always produced."""
    parts = [F.coalesce(c, F.lit("")) for c in (first, last, middle)]
    return F.trim(F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2]))


def flag_to_boolean(c: Column) -> Column:
    """True exactly when the text without outer spaces is '1'; null is false."""
    return F.coalesce(F.trim(c) == F.lit("1"), F.lit(False))


def guarded_ratio(numerator: Column, denominator: Column, otherwise=None) -> Column:
    """numerator / denominator as a double when the denominator is positive,
    else ``otherwise`` (null by default)."""
    ratio = numerator.cast("double") / denominator.cast("double")
    fallback = F.lit(otherwise).cast("double") if otherwise is not None else F.lit(None).cast("double")
    return F.when(denominator > 0, ratio).otherwise(fallback)


def masked_amount(date_c: Column, amount: Column, dtype: str = "decimal(19,2)") -> Column:
    """The amount when the date exists, else 0; a sold row with a null amount stays null."""
    return F.when(date_c.isNotNull(), amount).otherwise(F.lit(0).cast(dtype))


def day_name(c: Column) -> Column:
    """Full English weekday name ('Monday' ... 'Sunday')."""
    return F.date_format(c, "EEEE")


def decimal_id(c: Column) -> Column:
    """The id rule of the recruiting feed: outer spaces removed, the text must read
    as a decimal number ('7', '12.0', '12.7'); the result is its integer part, or
    null when it does not read ('x12', '', null)."""
    return F.trim(c).try_cast("decimal(38,10)").try_cast("bigint")


_OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def local_wall_clock(text: Column) -> Column:
    """ISO time text to the local wall-clock written, its zone offset dropped;
    null when it does not parse."""
    stripped = F.regexp_replace(F.trim(text), _OFFSET_SUFFIX, "")
    return stripped.try_cast("timestamp_ntz")


def moscow_midnight_bounds(as_of: str, offset: int, period: int) -> tuple[Column, Column]:
    """The feed's re-read window on Moscow wall-clock timestamps: from midnight of
    as_of - (offset + period) days, inclusive, to midnight of as_of - (offset - 1)
    days, exclusive. Timestamps in the feeds are already Moscow wall-clock."""
    day = F.to_date(F.lit(as_of))
    start = F.to_timestamp_ntz(F.date_sub(day, offset + period).cast("string"))
    end = F.to_timestamp_ntz(F.date_sub(day, offset - 1).cast("string"))
    return start, end


def wall_clock_seconds(c: Column) -> Column:
    """Seconds of a zone-less time since 1970 by the clock on the wall, whatever the
    session's zone; differences are right across clock changes too."""
    clock = F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), c).cast("double")
    return F.unix_date(F.to_date(c)) * 86400 + clock


def over_length(c: Column, limit: int) -> Column:
    """True when the text is longer than ``limit`` characters; null text is not."""
    return F.coalesce(F.length(c) > limit, F.lit(False))
