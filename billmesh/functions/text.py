"""Text column expressions.

``trim`` only removes ASCII spaces, so tabs and non-breaking spaces would
survive it. These expressions strip every Unicode white-space character
(the same set as Java's ``(?U)\\s``) with ``btrim`` over an explicit character
set, which stays inside whole-stage code generation and needs no regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(col: Column) -> Column:
    """The string with Unicode white space removed at both ends; null stays null."""
    return F.btrim(col, F.lit(UNICODE_SPACE))


def is_blank(col: Column) -> Column:
    """True when the value is null, empty or only Unicode white space."""
    return col.isNull() | (F.length(strip_space(col)) == 0)


def normalized_status(col: Column) -> Column:
    """Status compared across versions: stripped of white space and lower-cased."""
    return F.lower(strip_space(col))
