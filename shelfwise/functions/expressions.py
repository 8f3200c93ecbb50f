"""Column expressions, each defined once.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never send rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: a double-quoted field (a doubled quote inside is one quote)
# or an unquoted field without quotes or commas.  Possessive quantifiers never
# step back, so a field may be of any length.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
# A whole well-formed CSV line: fields separated by commas.
_LINE = rf"^{_FIELD}(?:,{_FIELD})*+$"
# A comma and the field after it; with a comma put before the line, every
# field of a well-formed line is one such match, found in linear time.
_COMMA_FIELD = rf",({_FIELD})"
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_REVENUE = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def time_key(date_col: Column) -> Column:
    """Seconds from 1970-01-01 to midnight UTC of a date, as a 64-bit integer.

    Computed from the day number, so it does not depend on the session time
    zone and does not wrap after 2038.
    """
    return F.unix_date(date_col).cast("long") * F.lit(86400)


def date_of_time_key(time_id: Column) -> Column:
    """The calendar date of a time key."""
    return F.date_from_unix_date((time_id / F.lit(86400)).cast("int"))


def exact_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, in exact decimal.

    Both operands are integers.  As decimal(19,0) their quotient carries 19
    places, so the final rounding is not a double rounding in practice.  NULL
    when the denominator is 0 or NULL.
    """
    num = numerator.cast("decimal(19,0)")
    den = F.nullif(denominator, F.lit(0)).cast("decimal(19,0)")
    return F.round(num / den, places).cast("decimal(38,2)")


def csv_line_is_well_formed(line: Column) -> Column:
    """True when the line splits into CSV fields with every quote closed."""
    return line.rlike(_LINE)


def csv_fields(line: Column) -> Column:
    """The raw fields of a well-formed CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_FIELD), 1)


def unquote_csv_field(raw: Column) -> Column:
    """A field's value: quotes removed, doubled quotes undone; an empty
    unquoted field is NULL, an empty quoted field is the empty string."""
    quoted = raw.startswith('"')
    body = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, body).when(raw == "", F.lit(None)).otherwise(raw)


def integer_field(value: Column) -> tuple[Column, Column]:
    """Parse an optionally signed 32-bit integer with optional surrounding
    spaces.  Returns (parsed, ok); NULL input is a valid NULL."""
    parsed = F.when(value.rlike(_INTEGER), _try_cast(F.trim(value), "int"))
    ok = value.isNull() | parsed.isNotNull()
    return parsed, ok


def revenue_field(value: Column) -> tuple[Column, Column]:
    """Parse a plain decimal with at most two places that fits decimal(10,2)."""
    parsed = F.when(value.rlike(_REVENUE), _try_cast(value, "decimal(10,2)"))
    ok = value.isNull() | parsed.isNotNull()
    return parsed, ok


def iso_date_field(value: Column) -> tuple[Column, Column]:
    """Parse a yyyy-mm-dd date that exists in the calendar."""
    parsed = F.when(value.rlike(_ISO_DATE), _try_cast(value, "date"))
    ok = value.isNull() | parsed.isNotNull()
    return parsed, ok


def _try_cast(value: Column, type_name: str) -> Column:
    return value.try_cast(type_name)
