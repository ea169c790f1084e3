"""Value checks for exported text fields.

Store exports carry every field as text.  A measure is accepted only when, after
trimming spaces, it is a plain decimal: an optional sign, digits, and optionally a
point followed by digits.  Grouped thousands (``1,204.50``), ``n/a``, ``#N/A``,
empty text and null are all rejected.  Dates use the ``M/d/yy`` layout and must
name a real calendar day; the two-digit year means 2000 + yy.

Every helper returns a typed Column that is null when the input is invalid, so the
checks run inside whole-stage code generation with no Python in the hot path.  A valid
number that is too large for its type is no invalid input: under ANSI mode, which is
Spark's default, it makes the job fail instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal after trimming spaces: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Integer after trimming spaces: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Month/day/two-digit-year layout of the store export.
DATE_LAYOUT = "M/d/yy"

MONEY = "decimal(18,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_value(c: Column | str, data_type: str = MONEY) -> Column:
    """The decimal held by a text field, or null when it is not a plain decimal.

    Digits beyond the scale of ``data_type`` are rounded.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.cast(data_type))


def integer_value(c: Column | str, data_type: str = "bigint") -> Column:
    """The integer held by a text field (spaces trimmed), or null when it is not one."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.cast(data_type))


def row_id_value(c: Column | str) -> Column:
    """A row id field as BIGINT, or null when the field is not an integer."""
    t = _col(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def mdy_date(c: Column | str, layout: str = DATE_LAYOUT) -> Column:
    """Date text in ``layout`` (default ``M/d/yy``, years 2000-2099) as a DATE, or null.

    Impossible days (``2/30/22``) and text in another layout (``1/7/2022``) give null.
    """
    return F.try_to_date(_col(c), layout)


def is_invalid(text: Column | str, value: Column) -> Column:
    """True where a text field is present but its typed value is missing."""
    return _col(text).isNotNull() & value.isNull()
