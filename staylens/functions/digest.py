"""Stable digest of a snapshot row's payload.

The digest lets the snapshot merge skip rows whose content did not change.
It is the lower-case hex SHA-256 of a canonical JSON text of the twelve
payload columns: '{' + '"name": value' entries joined by ', ' + '}', names in
code-point order, text as JSON strings with non-ASCII characters kept as
they are, integers in decimal, doubles in their shortest round-trip decimal
form with at least one fractional digit, and null as null. This is the text
Python's json.dumps(sort_keys=True, ensure_ascii=False) produces, built here
from column expressions so the digest runs inside whole-stage code
generation instead of a Python function per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload columns of a snapshot row and the JSON kind of each value.
SNAPSHOT_PAYLOAD_KINDS = {
    "listing_id": "text",
    "calendar_last_scraped": "text",
    "room_type": "text",
    "property_type": "text",
    "availability_30": "integer",
    "availability_60": "integer",
    "availability_90": "integer",
    "availability_365": "integer",
    "unavailability_rate_30_pct": "double",
    "unavailability_rate_60_pct": "double",
    "unavailability_rate_90_pct": "double",
    "unavailability_rate_365_pct": "double",
}

# The same columns in the order the canonical text lists them.
SNAPSHOT_PAYLOAD_COLUMNS = tuple(sorted(SNAPSHOT_PAYLOAD_KINDS))


def json_text(c: Column) -> Column:
    """A string as a JSON string literal; null as null.

    Text without quotes, backslashes or control characters only needs its
    quotes; in the rest control characters are escaped too, with lower-case digits.
    """
    c = c.cast("string")
    plain = ~c.rlike('[\\u0000-\\u001f"\\\\]')
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(plain, F.concat(F.lit('"'), c, F.lit('"')))
        .otherwise(F.concat(F.lit('"'), _escaped(c), F.lit('"')))
    )


def _escaped(c: Column) -> Column:
    short = {"\\": "\\\\", '"': '\\"', "\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r"}
    other = {chr(i): f"\\u{i:04x}" for i in range(32) if chr(i) not in short}
    for char, text in (short | other).items():  # backslashes first
        c = F.replace(c, F.lit(char), F.lit(text))
    return c


def json_integer(c: Column) -> Column:
    """An integer in decimal; null as null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def json_double(c: Column) -> Column:
    """A double as its shortest round-trip decimal with a fractional digit; null as null.

    Snapshot rates are two-decimal values; below 1e15 in magnitude they are
    printed from their whole number of hundredths ('66.67', '100.0',
    '-40.0'), which is the shortest text that reads back as the same double.
    This is plain integer arithmetic, no decimal cast and no regular
    expression. Whole values from 1e15 up to 1e16 print as plain integers
    with '.0'; beyond that Java's shortest digits are written with Python's
    exponent layout ('1e+17', '-3.07e+18'). Fractions in that range get no
    exponent either ('1000000000000103.4'). Any other double falls back to
    Java's shortest form, which agrees with Python's between 1e-3 and 1e7.
    """
    h = F.rint(c * 100)
    two_places = (F.abs(c) < F.lit(1e15)) & (h / 100.0 == c)
    whole = F.abs(h.cast("long"))
    cents = whole % 100
    frac = F.when(cents % 10 == 0, (cents / 10).cast("int").cast("string")).otherwise(
        F.lpad(cents.cast("string"), 2, "0")
    )
    fixed = F.concat(
        F.when(h < 0, F.lit("-")).otherwise(F.lit("")),
        F.call_function("div", whole, F.lit(100)).cast("string"),
        F.lit("."),
        frac,
    )
    plain_whole = F.concat(c.cast("decimal(20,0)").cast("string"), F.lit(".0"))
    java = c.cast("string")
    exponent = F.regexp_replace(
        F.regexp_replace(java, r"\.0E", "E"), r"E(-?)([0-9])$", "E$10$2"
    )
    python_exponent = F.regexp_replace(F.regexp_replace(exponent, "E-", "e-"), "E", "e+")
    big = F.abs(c) >= F.lit(1e15)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(two_places, fixed)
        .when(big & (F.abs(c) < F.lit(1e16)) & (F.rint(c) == c), plain_whole)
        .when(big & (F.abs(c) < F.lit(1e16)), F.regexp_replace(java, r"\.([0-9]{15})([0-9]+)E15$", "$1.$2"))
        .when(big & java.contains("E"), python_exponent)
        .otherwise(java)
    )


def _value(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "text":
        return json_text(c)
    if kind == "integer":
        return json_integer(c.cast("long"))
    return json_double(c.cast("double"))


def payload_text() -> Column:
    """Canonical JSON text of the twelve snapshot payload columns of a row."""
    entries = [
        F.concat(F.lit(f'"{name}": '), _value(name, SNAPSHOT_PAYLOAD_KINDS[name]))
        for name in SNAPSHOT_PAYLOAD_COLUMNS
    ]
    return F.concat(F.lit("{"), F.concat_ws(", ", *entries), F.lit("}"))


def payload_hash() -> Column:
    """Lower-case hex SHA-256 of payload_text()."""
    return F.sha2(payload_text(), 256)
