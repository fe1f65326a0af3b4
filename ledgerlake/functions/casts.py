"""Column expressions that type the raw text of the sales source.

The source delivers every field as text.  These expressions turn that text
into dates, integers and two-decimal amounts with lenient semantics: text
that does not fit the expected shape becomes null instead of failing the
job, whatever the session's ANSI setting is.  All of them are built-in
Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a whole-number quantity: optional spaces, optional sign, digits,
# optionally a point and more digits, optional spaces.  The integer part is
# group 1; anything else (exponents, "n/a", ".5") has no integer part.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"

# Shape of a decimal amount: optional sign, digits with an optional fraction
# (or a bare fraction), an optional exponent, surrounded by optional spaces.
# Currency signs and thousands separators do not fit and read as null.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Shape of an ISO calendar day, checked before parsing so that one-digit
# months or days are rejected the same way on every engine.
ISO_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


# A day written month first.
MONTH_FIRST_TEXT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"

# Whole cents of one amount.
CENTS = "decimal(34,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_prefix(c: Column | str) -> Column:
    """First ten characters of a date text; the time of day is ignored."""
    return F.substring(_col(c), 1, 10)


def parse_day(c: Column | str) -> Column:
    """Sale day of a date text: its first ten characters read strictly as
    ``yyyy-MM-dd``.  Short, malformed or impossible dates give null.

    Once the shape is checked, a plain cast validates the calendar day
    (``2025-02-30`` gives null) without a date-time formatter, which is the
    cheaper path per row."""
    prefix = date_prefix(c)
    return F.when(prefix.rlike(ISO_DAY_TEXT), prefix.try_cast("date"))


def iso_day_text(c: Column | str) -> Column:
    """A date text whose first ten characters are written month first, as
    ``yyyy-MM-dd``; any other text as it is."""
    text = _col(c)
    day = date_prefix(text)
    return F.when(day.rlike(MONTH_FIRST_TEXT), F.regexp_replace(day, MONTH_FIRST_TEXT, "$3-$1-$2")).otherwise(text)


def format_day(c: Column | str) -> Column:
    """A date written back as ``yyyy-MM-dd`` text (a plain cast, with no
    detour through a timestamp in the session time zone)."""
    return _col(c).cast("string")


def sale_date_text(c: Column | str) -> Column:
    """The silver ``sale_date``: the parsed sale day as ISO text, or null."""
    return format_day(parse_day(c))


def truncating_int(c: Column | str) -> Column:
    """Integer part of a quantity text (``12.7`` gives 12, ``-2`` gives -2).

    Exponents, words and values outside the 32-bit range give null."""
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast("int")


def decimal_double(c: Column | str) -> Column:
    """A decimal text read as a double; ``NaN`` in any case is allowed.

    Text that is not a plain decimal number, such as ``$5`` or ``1,234.50``,
    gives null."""
    text = _col(c)
    return (
        F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
        .when(F.lower(F.trim(text)) == "nan", F.lit(float("nan")))
    )


def rounded_amount(c: Column | str) -> Column:
    """A decimal text read as a double and rounded half-up to two places.

    ``1.005`` gives 1.01 and ``0.004`` gives 0.0; NaN stays NaN."""
    return F.round(decimal_double(c), 2)


def as_text(c: Column | str) -> Column:
    """A column cast to text with no trimming or case change."""
    return _col(c).cast("string")


def cents(c: Column | str) -> Column:
    """An amount that already carries two decimals, as a whole number of
    cents.  NaN, infinities and amounts of 1e32 or more give null, so sums skip them.

    Summing cents as decimals is exact and independent of how rows are
    partitioned, which a floating-point sum is not.  A double of 1e13 or more is
    read digit by digit, since multiplying it would round it again."""
    x = _col(c)
    usual = F.abs(x) < F.lit(1e13)
    return F.when(usual, F.rint(x * 100).cast("long").cast(CENTS)).when(
        F.abs(x) < F.lit(1e32), (x.cast("decimal(34,2)") * 100).cast(CENTS)
    )


def sum_to_cent(c: Column | str) -> Column:
    """Aggregate: exact sum of two-decimal amounts, returned as a double.

    NaN values are skipped; a group with no countable value gives null."""
    return dollars(F.try_sum(cents(c)))


def dollars(total_cents: Column | str) -> Column:
    """A number of whole cents as an amount."""
    return _col(total_cents).cast("double") / F.lit(100.0)
