"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Unicode (and Python's str.isspace) treats as white space:
# tab, line feed, vertical tab, form feed, carriage return, the four ASCII
# separators U+001C-U+001F, space, next line U+0085, no-break space U+00A0,
# ogham space U+1680, the spaces U+2000-U+200A, line and paragraph separators
# U+2028 and U+2029, narrow no-break space U+202F, medium mathematical space
# U+205F and ideographic space U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Full English month names, in calendar order.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def strip_unicode(col: Column | str) -> Column:
    """Remove all Unicode white space from both ends; inner text, case and nulls stay."""
    col = F.col(col) if isinstance(col, str) else col
    # Most texts begin and end with a visible ASCII character, which is far quicker to see than to trim.
    bare = F.substring(col, 1, 1).between("!", "~") & F.substring(col, -1, 1).between("!", "~")
    return F.when(bare, col).otherwise(F.trim(col, F.lit(UNICODE_WHITESPACE)))


def month_position(col: Column | str) -> Column:
    """1..12 for an exactly matching full English month name, 0 otherwise, null for null."""
    col = F.col(col) if isinstance(col, str) else col
    return F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), col).cast("int")


def checked_month_number(col: Column | str) -> Column:
    """Month number that stops the job on a name outside January..December (null included)."""
    col = F.col(col) if isinstance(col, str) else col
    pos = month_position(col)
    return F.when(
        pos.isNull() | (pos == 0),
        F.raise_error(F.concat(F.lit("unknown month name in an active sales row: "),
                               F.coalesce(col, F.lit("<null>")))),
    ).otherwise(pos)


def normalize_column_name(name: str) -> str:
    """Strip, lower-case, and turn each space or hyphen into an underscore."""
    return name.strip().lower().replace(" ", "_").replace("-", "_")
