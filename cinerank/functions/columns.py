"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Time conversions use epoch arithmetic rather than the session time zone, so a day or a month
is the UTC one whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = 86_400_000_000

# The rating scale that model estimates are clamped to.
RATING_MIN = 1.0
RATING_MAX = 5.0

UNKNOWN_TITLE = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_rating(c: Column | str, lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """Clamp an estimate to [lo, hi]; NULL stays NULL and NaN stays NaN.

    ``least``/``greatest`` would turn NaN into ``hi`` (NaN sorts above every number in Spark),
    so the comparisons are spelled out.
    """
    x = _col(c).cast("double")
    return (
        F.when(F.isnan(x), x)
        .when(x < F.lit(lo), F.lit(lo))
        .when(x > F.lit(hi), F.lit(hi))
        .otherwise(x)
    )


def utc_date_from_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date_of(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_month_from_epoch(seconds: Column | str) -> Column:
    """First day of the UTC calendar month of an epoch-seconds value."""
    return F.trunc(utc_date_from_epoch(seconds), "month")


def epoch_to_timestamp(seconds: Column | str) -> Column:
    return F.timestamp_seconds(_col(seconds))


def timestamp_to_epoch_seconds(ts: Column | str) -> Column:
    """Fractional epoch seconds of a timestamp (microsecond precision)."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def title_or_unknown(title: Column | str) -> Column:
    return F.coalesce(_col(title), F.lit(UNKNOWN_TITLE))


def pair_hash_prefix(user: Column | str, movie: Column | str, seed: str = "42") -> Column:
    """First 8 lower-case hex digits of md5('<seed>:<user>:<movie>').

    The value depends only on the pair, never on row order or partitioning, so every row of a
    (user, movie) pair lands on the same side of a split and reruns repeat it exactly.
    """
    text = F.concat(
        F.lit(f"{seed}:"), _col(user).cast("string"), F.lit(":"), _col(movie).cast("string")
    )
    return F.substring(F.md5(text), 1, 8)


def is_holdout(user: Column | str, movie: Column | str, seed: str = "42",
               fraction_hex: str = "40000000") -> Column:
    """True for about 25% of pairs: those whose hash prefix sorts below 0x40000000."""
    return pair_hash_prefix(user, movie, seed) < F.lit(fraction_hex)


def pair_fold(user: Column | str, movie: Column | str, folds: int = 5, seed: str = "42") -> Column:
    """Cross-validation fold of a pair: the hash prefix read as an unsigned integer, mod folds."""
    return (F.conv(pair_hash_prefix(user, movie, seed), 16, 10).cast("long") % F.lit(folds)).cast(
        "int"
    )


def usable_features(features: Column | str) -> Column:
    """Features that can enter a dot product: non-NULL and holding no NULL or NaN element."""
    f = _col(features)
    return f.isNotNull() & F.forall(f, lambda x: x.isNotNull() & ~F.isnan(x))


def dot_or_zero(p: Column | str, q: Column | str) -> Column:
    """Dot product in double precision, or 0 when either side is missing, holds a NULL or the
    lengths differ. Terms are added left to right starting from 0.0."""
    p, q = _col(p), _col(q)
    dot = F.aggregate(
        F.zip_with(p, q, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    ok = usable_features(p) & usable_features(q) & (F.size(p) == F.size(q))
    return F.when(ok, dot).otherwise(F.lit(0.0))


def parse_unsigned_long(text: Column | str) -> Column:
    """Digits-only text (after trimming spaces) that fits a signed 64-bit value, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def parse_signed(text: Column | str, to_type: str) -> Column:
    """Optionally '-'-signed digits (after trimming spaces) that fit ``to_type``, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast(to_type))


def drop_one_trailing_cr(text: Column | str) -> Column:
    t = _col(text)
    return F.when(t.endswith("\r"), F.left(t, F.length(t) - 1)).otherwise(t)
