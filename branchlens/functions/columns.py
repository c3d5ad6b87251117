"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so it
runs inside the JVM and stays eligible for whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII separator controls.
_WS = r"[\s\x{1c}-\x{1f}]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"
_INNER_WS = rf"(?U){_WS}+"

# Word tokens of the sentiment and topic text preparation.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+(?:['-][\p{L}\p{N}_]+)*"
# Words of the topic vectorizer: runs of two or more word characters.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# An ISO local timestamp: date, 'T' or space, time with seconds, optional fraction.
_ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"

# Relative review dates such as "3 months ago" or "an hour ago".
_RELATIVE = r"^(a|an|[0-9]+)\s+([a-z]+)"
# Steps that reach back through all years from 9999 to 1; larger counts have no date.
_CALENDAR_STEPS = {"year": 9_999, "month": 119_988, "week": 521_723, "day": 3_652_059, "hour": 87_649_416,
                   "minute": 5_258_964_960}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` reads it.

    A column made in a step of its own is not enough: when a later filter moves below that
    step, Spark writes the column's whole expression into every place that reads it.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def strip_ws(c) -> Column:
    """Remove outer white space, Unicode-aware."""
    return F.regexp_replace(col(c), _OUTER_WS, "")


def squeeze_ws(c) -> Column:
    """Strip outer white space and turn every inner run into one space."""
    return F.regexp_replace(strip_ws(c), _INNER_WS, " ")


def is_blank(c) -> Column:
    """True for '' and white-space-only strings; NULL stays NULL."""
    return strip_ws(c) == F.lit("")


def is_valid_review_text(c) -> Column:
    """Real review text: not NULL and at least three ASCII letters anywhere."""
    c = col(c)
    return c.isNotNull() & c.rlike("[a-zA-Z](?:[^a-zA-Z]*+[a-zA-Z]){2}")  # stops at the third letter


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def real_number(c) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def parse_iso_local(c) -> Column:
    """Read an ISO local timestamp ('T' or space, optional fraction); NULL otherwise."""
    c = col(c)
    return F.when(c.rlike(_ISO_LOCAL), c.try_cast("timestamp_ntz"))


def is_iso_local(c) -> Column:
    return parse_iso_local(c).isNotNull()


def iso_text(ts) -> Column:
    """'yyyy-MM-ddTHH:mm:ss', plus '.ffffff' only when microseconds are non-zero."""
    ts = col(ts)
    frac = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
    )


def relative_date_parts(review_date) -> Column:
    """Fields t (the trimmed text), n and unit of a relative date text; n and unit are NULL when it does not match."""
    def counted(p):
        n = F.when(p["n"].isin("a", "an"), F.lit(1)).otherwise(p["n"].try_cast("long"))
        unit = F.lit(None).cast("string")
        for name in reversed(_CALENDAR_STEPS):
            unit = F.when(p["word"].contains(name), F.lit(name)).otherwise(unit)
        return F.struct(p["t"].alias("t"), n.alias("n"), unit.alias("unit"))

    def split(t):
        return F.struct(t.alias("t"), *(F.regexp_extract(t, _RELATIVE, i).alias(name) for i, name in ((1, "n"), (2, "word"))))

    return computed_once(computed_once(strip_ws(F.lower(col(review_date))), split), counted)


def with_relative_date(df, review_date: str, base_ts, out: str):
    """Add ``out`` = ``normalize_relative_date(review_date, base_ts)``."""
    return df.withColumn(out, normalize_relative_date(review_date, base_ts))


def is_unparsed_relative_date(review_date) -> Column:
    """True when a non-trivial date text matches no rule and so falls back to the scrape date."""
    def unread(p):
        trivial = p["t"].isNull() | p["t"].isin("", "today", "now", "yesterday")
        return ~trivial & p["unit"].isNull()

    return computed_once(relative_date_parts(review_date), unread)


def normalize_relative_date(review_date, base_ts) -> Column:
    """Calendar date of a relative date text, counted back from ``base_ts``.

    NULL, '', 'today' and 'now' give the base date and 'yesterday' the day before.
    "<n|a|an> <word>" steps back by the first unit the word contains (year, month,
    week, day, hour, minute): years and months by calendar steps clamped to the month
    end, hours and minutes from the timestamp. A date before year 1 gives NULL, anything
    else the base date.
    """
    parts = F.struct(relative_date_parts(review_date).alias("p"), col(base_ts).alias("base"))
    return computed_once(parts, lambda x: _relative_date_rule(x["p"]["t"], x["p"]["n"], x["p"]["unit"], x["base"]))


def _relative_date_rule(t: Column, n: Column, unit: Column, base_ts: Column) -> Column:
    base = F.to_date(base_ts)
    n_ok = F.lit(False)
    for name, most in _CALENDAR_STEPS.items():
        n_ok = n_ok | ((unit == name) & (n <= most))
    n = F.when(n_ok, n)
    ni = F.when(unit != "minute", n).cast("int")
    stepped = (
        F.when(unit == "year", F.add_months(base, -ni * 12))
        .when(unit == "month", F.add_months(base, -ni))
        .when(unit == "week", F.date_sub(base, ni * 7))
        .when(unit == "day", F.date_sub(base, ni))
        .when(unit == "hour", F.to_date(F.timestamp_add("HOUR", -ni, base_ts)))
        .when(unit == "minute", F.to_date(F.timestamp_add(
            "MINUTE", -(n % 60).cast("int"), F.timestamp_add("HOUR", -F.floor(n / 60).cast("int"), base_ts))))
    )
    return (
        F.when(base_ts.isNull(), F.lit(None).cast("date"))
        .when(t.isNull() | t.isin("", "today", "now"), base)
        .when(t == "yesterday", F.date_sub(base, 1))
        .when(unit.isNull(), base)
        .when(stepped >= F.lit("0001-01-01").cast("date"), stepped)
    )


# City rules of the branch dimension: substring patterns, first match wins.
CITY_RULES = [
    (["casablanca"], "Casablanca"),
    (["rabat"], "Rabat"),
    (["marrakech", "marrakesh"], "Marrakech"),
    (["fes", "fès", "fez"], "Fès"),
    (["tanger", "tangier"], "Tanger"),
    (["agadir"], "Agadir"),
    (["meknes", "meknès"], "Meknès"),
    (["oujda"], "Oujda"),
]
OTHER_CITY = "Other"


def classify_city(address, rules=None, default: str = OTHER_CITY) -> Column:
    """First rule whose pattern occurs in the address ignoring case, else ``default``."""
    folded = F.lower(col(address))
    expr = None
    for patterns, city in rules or CITY_RULES:
        cond = None
        for p in patterns:
            hit = folded.contains(p.lower())
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(city)) if expr is None else expr.when(cond, F.lit(city))
    return F.coalesce(expr.otherwise(F.lit(None)), F.lit(default))


def postal_code(address) -> Column:
    """The leftmost run of five ASCII digits, NULL without one."""
    code = F.regexp_extract(col(address), "([0-9]{5})", 1)
    return F.when(code != "", code)


def round_half_up(c, scale: int = 2) -> Column:
    """Round half away from zero from the exact decimal value, returned as double."""
    return F.round(col(c).cast("decimal(38,12)"), scale).cast("double")


def exact_mean(c) -> Column:
    """Mean of a rating-like double computed in decimal, so rounding sees the exact value."""
    return F.avg(col(c).cast("decimal(20,6)"))


def ts_literal(ts: _dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(d) -> Column:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d).cast("date")
