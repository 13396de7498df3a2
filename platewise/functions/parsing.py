"""Column expressions that turn raw listing text into typed values.

Every function returns a native ``Column`` so parsing stays inside whole-stage
codegen; nothing here is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that count as whitespace when stripping raw text: ASCII
# controls \t \n \v \f \r, the separators U+001C..U+001F, space, U+0085,
# no-break space U+00A0, U+1680, U+2000..U+200A, line and paragraph
# separators U+2028 and U+2029, U+202F, U+205F and U+3000.  The same pattern
# is valid in Java regular expressions and in RE2.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A plain or exponent decimal numeral: optional sign, digits with an optional
# point (or a leading point), optional exponent.  Words such as nan or
# infinity, suffixes such as 4.1d and empty text do not match.
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The same characters as a plain string, for trimming without a regex.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def parse_numeral(text: Column | str) -> Column:
    """Already-stripped text as a double when it is a plain numeral, else null
    (also null for a numeral too large for a double)."""
    text = _col(text)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMERAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def lenient_double(c: Column | str) -> Column:
    """Strip the text and parse it as a double when it is a plain numeral.

    Anything that is not a numeral gives null, and so does a numeral too large
    for a double, so the result never holds NaN or an infinity.
    """
    return parse_numeral(strip_whitespace(c))


def parse_rating(c: Column | str) -> Column:
    """Rating text such as ``4.1/5`` or ``4.1 /5`` as a double.

    Every literal ``/5`` is deleted before parsing, so ``4/50`` gives 40.0 and
    ``3.5/5/5`` gives 3.5; ``NEW``, ``-`` and junk give null.  No range check.
    """
    return lenient_double(F.replace(_col(c), F.lit("/5"), F.lit("")))


def parse_cost(c: Column | str) -> Column:
    """Cost-for-two text such as ``1,200`` as a double; junk gives null."""
    return lenient_double(F.replace(_col(c), F.lit(","), F.lit("")))


def parse_flag(c: Column | str) -> Column:
    """Exactly ``Yes`` is true, exactly ``No`` is false, anything else null."""
    c = _col(c)
    return F.when(c == "Yes", F.lit(True)).when(c == "No", F.lit(False))


def primary_cuisine(c: Column | str) -> Column:
    """The first item of a comma list of cuisines, whitespace-stripped.

    The result may be empty (``,Thai`` gives ``''``); null stays null.
    """
    return strip_whitespace(F.substring_index(_col(c), ",", 1))


def empty_as_null(c: Column | str) -> Column:
    """Null for empty text, the text otherwise."""
    c = _col(c)
    return F.when(c != "", c)
