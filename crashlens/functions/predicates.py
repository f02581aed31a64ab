"""Column expressions shared by the reports; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals(c: str | Column, value: str) -> Column:
    """Exact, case-sensitive match; NULL never matches."""
    return col_(c) == F.lit(value)


def one_of(c: str | Column, values: Iterable[str]) -> Column:
    """The column equals one of `values` exactly; NULL never matches."""
    return col_(c).isin(list(values))


def any_column_in(columns: Iterable[str | Column], values: Iterable[str]) -> Column:
    """Any of `columns` equals a listed value; a NULL in one does not hide a match in another."""
    vals = list(values)
    preds = [F.coalesce(col_(c).isin(vals), F.lit(False)) for c in columns]
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def not_placeholder(c: str | Column, placeholders: Iterable[str]) -> Column:
    """The column holds a real value: not NULL and none of the placeholder labels."""
    return col_(c).isNotNull() & ~col_(c).isin(list(placeholders))


def mentions(c: str | Column, text: str) -> Column:
    """Literal, case-sensitive substring test; NULL never matches."""
    return F.coalesce(col_(c).contains(text), F.lit(False))


# A well-formed vehicle identification number: 17 characters, digits and
# capital letters except I, O and Q.
VIN_PATTERN = r"\A[A-HJ-NPR-Z0-9]{17}\z"


def well_formed_vin(c: str | Column = "VIN") -> Column:
    return F.coalesce(col_(c).rlike(VIN_PATTERN), F.lit(False))


# White space in the Unicode sense (including the no-break space), as Python's
# str.strip() removes it.
_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+"
_EDGE_SPACE = f"^{_SPACE}|{_SPACE}$"


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def one_spelling(c: str | Column) -> Column:
    """The text in upper case, without white space at its ends and with single spaces inside."""
    return F.upper(F.regexp_replace(strip_space(c), _SPACE, " "))


def is_blank(c: str | Column) -> Column:
    """Text consisting only of spaces, the empty string included."""
    return col_(c).rlike(r"\A *\z")


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(c: str | Column) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(col_(c)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))
