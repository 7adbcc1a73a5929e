"""Text rules shared by several jobs: number typing, blankness and time form.

All rules are regular expressions evaluated by the JVM (``rlike`` finds a match
anywhere, so the patterns anchor with ``\\A`` and ``\\z``).  ``try_cast`` alone is
too lenient for the log's typing rule: it accepts padded integers, ``nan`` and
``inf``, so each cast is guarded by the exact accepted form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer field: optional sign, ASCII digits only (range is checked by the cast).
INT_FORM = r"\A[+-]?[0-9]+\z"

# Double field: Java's decimal grammar after trimming characters up to U+0020:
# optional sign, then digits with optional point, exponent and d/D/f/F suffix,
# or NaN, or Infinity.
DOUBLE_FORM = (r"\A[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)"
               r"([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*\z")

# Blank means null, empty or only white space: Java white space plus Unicode
# space separators (this covers tab, line breaks, U+3000 and no-break spaces).
NON_BLANK = r"[^\p{javaWhitespace}\p{Z}]"

# Request times are usable only in this exact form.
TIME_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_int_text(c: Column) -> Column:
    """True when the text is a 32-bit integer under the typing rule."""
    return c.rlike(INT_FORM) & c.try_cast("int").isNotNull()


def is_double_text(c: Column) -> Column:
    return c.rlike(DOUBLE_FORM)


def parse_int(c: Column) -> Column:
    """Text to int; anything outside the rule (or null) becomes 0."""
    return F.coalesce(F.when(c.rlike(INT_FORM), c.try_cast("int")), F.lit(0))


def parse_double(c: Column) -> Column:
    """Text to double; anything outside the rule (or null) becomes 0.0.  Text that meets
    the rule converts with Java's parser, which itself trims characters up to U+0020
    and accepts the d/D/f/F suffix."""
    return F.coalesce(F.when(c.rlike(DOUBLE_FORM), c.try_cast("double")), F.lit(0.0))


def is_not_blank(c: Column) -> Column:
    """True when the text holds a character other than white space."""
    return F.coalesce(c, F.lit("")).rlike(NON_BLANK)


def exact_time(c: Column) -> Column:
    """The value when it has the exact form yyyy-MM-dd HH:mm:ss, else null."""
    return F.when(c.rlike(TIME_FORM), c)
