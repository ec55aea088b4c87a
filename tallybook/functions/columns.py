"""Column expressions. Each returns a Column evaluated inside Spark's generated
code; none calls back into Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order, as feed dates spell them.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Seasons that straddle two calendar years, and the year each is reported as.
SPLIT_SEASON_YEARS = {"2007/08": 2008, "2009/10": 2010, "2020/21": 2020}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_when(cond: Column) -> Column:
    """Number of rows where `cond` holds (NULL counts as false)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def sum_when(cond: Column, value: Column | str) -> Column:
    """Sum of `value` over rows where `cond` holds; 0 when none do."""
    return F.sum(F.when(cond, _c(value)).otherwise(0)).cast("bigint")


def int_div(num: Column | str, den: Column | str) -> Column:
    """floor(num / den) for integers with den > 0, computed exactly."""
    n, d = _c(num).cast("bigint"), _c(den).cast("bigint")
    return ((n - F.pmod(n, d)) / d).cast("bigint")


def half_up_units(num: Column | str, den: Column | str) -> Column:
    """round(num / den, 2) * 100 as an exact integer, rounding halves up.

    num and den are non-negative integers; NULL when den is 0 or NULL.
    Integer arithmetic avoids the binary-double error that makes 1.005 round
    differently from engine to engine.
    """
    n, d = _c(num).cast("bigint"), _c(den).cast("bigint")
    return F.when(d != 0, int_div(n * 200 + d, d * 2))


def rate(num: Column | str, den: Column | str, scale: int = 1) -> Column:
    """num * scale / den rounded half-up to 2 places, as a double; NULL on a zero divisor."""
    units = half_up_units(_c(num) * scale, den)
    return (units / F.lit(100.0)).cast("double")


def decimal_rate(num: Column | str, den: Column | str, scale: int = 1,
                 precision: int = 10) -> Column:
    """Like rate, as decimal(precision, 2)."""
    units = half_up_units(_c(num) * scale, den)
    return (units.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def overs_notation(balls: Column | str) -> Column:
    """Cricket overs notation: 22 legal balls is 3.4 overs."""
    b = _c(balls).cast("bigint")
    return ((F.floor(b / 6) * 10 + b % 6) / F.lit(10.0)).cast("double")


def opponent(team: Column | str, team1: Column | str, team2: Column | str) -> Column:
    """The other side of a match: team2 when `team` is team1, else team1."""
    return F.when(_c(team) == _c(team1), _c(team2)).otherwise(_c(team1))


def season_year(season: Column | str) -> Column:
    """A season label as its year: split seasons map to their stated year,
    other labels are cast to int (NULL when not a number)."""
    s = _c(season)
    out = F
    for label, year in SPLIT_SEASON_YEARS.items():
        out = out.when(s == label, F.lit(year))
    return out.otherwise(s.try_cast("int"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / 3600) * 3600)


def iso_date(text: Column | str) -> Column:
    """A yyyy-MM-dd string as a date; NULL when the text is not a real date."""
    t = _c(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(t, "yyyy-MM-dd"))


def short_date_label(date: Column | str) -> Column:
    """A date printed as dd-MMM-yy, for example 01-Oct-20."""
    return F.date_format(_c(date), "dd-MMM-yy")


def feed_date(text: Column | str) -> Column:
    """A dd-MMM-yy feed date as a date, reading yy as 2000 + yy.

    Month abbreviations must be spelled exactly as in MONTH_ABBREVIATIONS
    (Spark's own month parsing ignores case, so the spelling is checked first);
    anything else, and impossible days such as 31-Feb, give NULL.
    """
    t = _c(text)
    pattern = "^[0-9]{2}-(" + "|".join(MONTH_ABBREVIATIONS) + ")-[0-9]{2}$"
    return F.when(t.rlike(pattern), F.try_to_date(t, "dd-MMM-yy"))


def object_path(key: Column | str) -> Column:
    """An object key URL-decoded ('+' is a space, %XX UTF-8 bytes). A key with a malformed
    escape stays as written."""
    return F.coalesce(F.try_url_decode(_c(key)), _c(key))


def object_uri(bucket: Column | str, key: Column | str) -> Column:
    """s3://bucket/key with the key decoded."""
    return F.concat(F.lit("s3://"), _c(bucket), F.lit("/"), object_path(key))


def route_label(uri: Column | str) -> Column:
    """Which feed a landing file belongs to: 'parquet' when the path contains
    that text (case-sensitive), else 'avro', else 'unsupported'."""
    u = _c(uri)
    return (F.when(u.contains("parquet"), F.lit("parquet"))
            .when(u.contains("avro"), F.lit("avro"))
            .otherwise(F.lit("unsupported")))


def content_id(*cols: Column | str) -> Column:
    """A SHA-256 hex id that is equal for two rows exactly when all `cols` are equal.

    Each value is written as <length>:<text>, NULL as '-', joined by '|', so
    no two different rows can produce the same text before hashing.
    """
    parts = []
    for c in cols:
        s = _c(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit("-")))
    return F.sha2(F.concat_ws("|", *parts), 256)
