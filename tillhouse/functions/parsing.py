"""Parse raw strings as numbers, dates and booleans without raising on invalid input.

Invalid numbers and dates become null. Spark's casts alone are too lenient for hand-edited feeds
(they accept tabs, ``NaN``, ``1d`` and ``2011-2``), so each cast is guarded by a regex that defines
the accepted syntax. Each function takes the name of a string column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear, even on long malformed strings.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DOLLARS_AND_CENTS_PATTERN = r"\A\d+\.\d+\z"
_ISO_DATE_PATTERN = r"\A *\d\d\d\d-\d\d-\d\d *\z"
_POWERS_OF_TEN = f"array({', '.join(f'{10**exponent}L' for exponent in range(19))})"


def whole_number(text: str) -> Column:
    """Parse a signed decimal as a bigint, rounding half away from zero; null on overflow.

    An exponent and surrounding spaces are allowed, so ``12``, `` 12``, ``0012``, ``12.0`` and
    ``1.2e1`` all parse as 12.
    """
    # Fast path: skip the regex for plain integers, whose digit count equals their byte length.
    value = f"try_cast({text} AS bigint)"
    plain_integer = (
        f"IF({value} >= get({_POWERS_OF_TEN}, octet_length({text}) - 1), {value}, NULL)"
    )
    use_fast_path = f"{text} >= '1' AND {text} < ':' AND NOT contains({text}, '.')"
    return F.expr(
        f"coalesce(IF({use_fast_path}, {plain_integer}, NULL), {_rounded_number_sql(text)})"
    )


def whole_dollars(text: str) -> Column:
    """Parse like ``whole_number``, with a fast path for amounts such as ``1234.56``."""
    # A double has enough precision to round values of up to 14 digits correctly.
    use_fast_path = (
        f"octet_length({text}) <= 15 AND {text} RLIKE r'{_DOLLARS_AND_CENTS_PATTERN}'"
    )
    return F.expr(
        f"IF({use_fast_path}, floor(double({text}) + 0.5D), {_rounded_number_sql(text)})"
    )


def rounding_remainder_cents(text: str) -> Column:
    """Return the amount minus its ``whole_dollars`` value, in cents (-50 to 50)."""
    exact_amount = F.expr(
        f"IF(abs(double({text})) < 0.001D, 0, try_cast({text} AS decimal(21, 2)))"
    )
    dollars = whole_dollars(text)
    return F.when(dollars.isNotNull(), ((exact_amount - dollars) * 100).cast("bigint"))


def parse_double(text: str) -> Column:
    """Parse a finite double without rounding, using the same syntax as ``whole_number``."""
    value = f"try_cast({text} AS double)"
    # Most markdown values are NA, and a string comparison is cheaper than the regex.
    is_number = f"{text} != 'NA' AND {text} RLIKE r'{_NUMBER_PATTERN}'"
    return F.expr(
        f"IF({is_number} AND abs({value}) < double('Infinity'), {value}, NULL)"
    )


def iso_date(text: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, allowing surrounding spaces."""
    is_date = f"{text} RLIKE r'{_ISO_DATE_PATTERN}' AND NOT contains({text}, '0000')"
    return F.expr(f"IF({is_date}, try_cast({text} AS date), NULL)")


def parse_boolean(text: str) -> Column:
    """Return true for ``TRUE`` (case-insensitive, untrimmed) and false otherwise, even for null."""
    return F.expr(f"octet_length({text}) <=> 4 AND {text} RLIKE '(?i)true'")


def is_boolean_text(text: str) -> Column:
    """Check whether the string is ``TRUE`` or ``FALSE``, ignoring case."""
    return F.col(text).rlike(r"(?i)\A(?:true|false)\z")


def _rounded_number_sql(text: str) -> str:
    # Check the magnitude as a double first: extreme exponents are very slow to cast to decimal.
    is_near_zero = f"abs(try_cast({text} AS double)) < 0.25D"
    rounded = f"try_cast(try_cast({text} AS decimal(19, 0)) AS bigint)"
    return f"IF({text} RLIKE r'{_NUMBER_PATTERN}', IF({is_near_zero}, 0L, {rounded}), NULL)"
