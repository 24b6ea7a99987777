"""String expressions with the exact semantics of the original line-oriented jobs.

Every function returns a ``Column`` built from Spark built-ins so that it runs
inside whole-stage code generation; no Python is involved at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as the original readers understand it: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = "[ \\t\\n\\u000B\\f\\r]"
# ``\z`` is the end of the text; ``$`` would also match before a final line terminator.
DECIMAL_INTEGER = "^[+-]?[0-9]+\\z"
DECIMAL_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_tokens(line) -> Column:
    """Split a line into words the way the original jobs do.

    Trailing U+0020 spaces are dropped, then the rest is cut at every single
    space.  An empty line is one empty token, a line of spaces has none, and
    empty strings between adjacent spaces or before a leading space are tokens.
    Tabs, no-break spaces, punctuation and case stay inside tokens.  Null in,
    null out.
    """
    c = _col(line)
    trimmed = F.rtrim(c)  # Spark's rtrim removes U+0020 only
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def ascii_fields(line) -> Column:
    """Cut a line at runs of ASCII whitespace; leading whitespace yields an empty
    first field and trailing whitespace yields none."""
    c = _col(line)
    return F.split(F.regexp_replace(c, ASCII_WHITESPACE + "+\\z", ""), ASCII_WHITESPACE + "+", -1)


def comma_fields(line) -> Column:
    """Cut a line at commas, dropping trailing empty fields."""
    c = _col(line)
    return F.split(F.regexp_replace(c, ",+\\z", ""), ",", -1)


def is_decimal_integer(s) -> Column:
    """True for an optional sign followed by ASCII digits only."""
    return _col(s).rlike(DECIMAL_INTEGER)


def is_decimal_number(s) -> Column:
    """True for a decimal number with optional sign, fraction and exponent."""
    return _col(s).rlike(DECIMAL_NUMBER)


def host_of(page) -> Column:
    """Host of a page URL: the text after the first ``://`` up to the next ``/``,
    ``?`` or ``#`` (or the end), ASCII letters lower-cased.  A page without
    ``://`` is its own host."""
    c = _col(page)
    pos = F.instr(c, "://")
    after = F.substring(c, pos + 3, 1 << 30)
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(pos > 0, lowered).otherwise(c)


def utf16_key(line) -> Column:
    """Binary sort key that orders strings by UTF-16 code units, as the JVM's String.compareTo does."""
    return F.encode(_col(line), "UTF-16BE")
