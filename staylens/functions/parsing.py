"""Lenient parsing and exact rounding, as Spark column expressions.

Every listing field arrives as text. The reports read numbers and dates out
of it with rules that never fail a job on bad text: a value that does not
match the rule becomes null. Spark's own casts are looser than these rules
(they trim blanks and accept decimals or time suffixes), so each parser
checks the text against a pattern before casting.

Percentages and means are rounded half to even on exact values. They are
computed in whole hundredths with integer arithmetic, so neither floating
point error nor the order in which partitions are combined can change a
result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Horizons, in days, of the availability counters of a listing export.
AVAILABILITY_HORIZONS = (30, 60, 90, 365)

# Lower-cased spellings of instant_bookable that mean "bookable".
INSTANT_BOOKABLE_TRUE = ("t", "true", "1", "yes", "y")

# Label of listings or snapshots that have no neighbourhood.
UNKNOWN = "inconnu"

_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_PRICE_TEXT = r"\A\$?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.[0-9]{1,2})?\z"
_DATE_TEXT = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: str | Column, type_name: str = "bigint") -> Column:
    """Integer read from text: an optional sign then ASCII digits, nothing else.

    Blanks, decimals ('12.7') and values that do not fit the type give null.
    """
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast(type_name))


def to_int32(c: str | Column) -> Column:
    """to_int with a 32-bit result; larger values give null."""
    return to_int(c, "int")


def scrape_date(c: str | Column) -> Column:
    """Date read as year-month-day: four-digit year, one- or two-digit month and day.

    Anything else ('n/a', a trailing time of day, blanks) and impossible
    dates such as 2023-02-29 give null.
    """
    c = _col(c)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, "yyyy-M-d"))


def scrape_month(c: str | Column) -> Column:
    """First day of the month of scrape_date(c), as a date."""
    return F.trunc(scrape_date(c), "month")


def export_date(source_file: str | Column = "source_file") -> Column:
    """The date D of an export file named like '.../listings_D_....csv'."""
    return F.try_to_date(F.regexp_extract(_col(source_file), r"listings_([0-9]{4}-[0-9]{2}-[0-9]{2})_", 1), "yyyy-MM-dd")


def price(c: str | Column = "price") -> Column:
    """A price like '$1,234.00' as an exact decimal: an optional '$', digits, plain or in groups of three, and cents.

    Anything else gives null, and so does a price of more than 24 digits.
    """
    c = _col(c)
    return F.when(c.rlike(_PRICE_TEXT), F.regexp_replace(c, "[$,]", "").try_cast("decimal(26,2)"))


def neighbourhood(c: str | Column = "neighbourhood_cleansed") -> Column:
    """Neighbourhood label, with 'inconnu' standing for a missing one."""
    return F.coalesce(_col(c), F.lit(UNKNOWN))


def half_even_div(num: Column, den: Column) -> Column:
    """num / den for integers, rounded half to even to an integer (a long).

    Null when den is 0 or either side is null.
    """
    n = num.cast("long")
    d = den.cast("long")
    trunc = F.when(d != 0, F.call_function("div", n, d))
    rem = n - trunc * d
    sign = F.when((n < 0) == (d < 0), F.lit(1)).otherwise(F.lit(-1))
    twice = F.abs(rem) * 2
    ad = F.abs(d)
    bump = (
        F.when(twice > ad, sign)
        .when((twice == ad) & (trunc % 2 != 0), sign)
        .otherwise(F.lit(0))
    )
    return (trunc + bump).cast("long")


def percent(part: str | Column, total: str | Column) -> Column:
    """100 * part / total rounded half to even to 2 places (a double)."""
    return half_even_div(_col(part).cast("long") * 10000, _col(total)) / F.lit(100.0)


def unavailability_rate(available_days: str | Column, horizon: int) -> Column:
    """(horizon - available_days) / horizon * 100, rounded half to even to 2 places.

    The value is not clamped: more free days than the horizon gives a negative
    rate. The division runs on decimals, whose six guard digits decide every
    half-way case exactly for these horizons, for any 64-bit count.
    """
    a = _col(available_days).cast("decimal(20,0)")
    n = F.lit(horizon).cast("decimal(20,0)")
    exact = (n - a) * F.lit(100).cast("decimal(3,0)") / F.lit(horizon).cast("decimal(3,0)")
    return F.bround(exact, 2).cast("double")


def hundredths(rate: str | Column) -> Column:
    """A two-decimal value as a whole number of hundredths, exact for rates of any 64-bit count."""
    return F.rint(_col(rate) * 100).try_cast("decimal(28,0)")


def mean_of_hundredths(total: Column, n: Column) -> Column:
    """total / n in hundredths, rounded half to even to 2 places; null when n is 0."""
    count = F.when(n != 0, n).cast("decimal(20,0)")
    rest = total % count
    whole = ((total - rest) / count).cast("decimal(38,0)")
    twice = F.abs(rest) * 2
    away = (twice > count) | ((twice == count) & (whole % 2 != 0))
    return (whole + F.when(away, F.signum(total).cast("int")).otherwise(0)).cast("double") / F.lit(100.0)


def mean_hundredths(rate: str | Column) -> Column:
    """Aggregate: exact mean of two-decimal values, rounded half to even to 2 places.

    Nulls are skipped; the mean of no values is null.
    """
    h = hundredths(rate)
    return mean_of_hundredths(F.sum(h), F.count(h))
