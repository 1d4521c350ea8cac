"""Text rules for sheet cells: missing markers, white space, label tokens and hour text.

Every function returns a Column expression, so the work stays inside the JVM and
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole cells that a spreadsheet reader treats as "no value". A cell must equal one of
# these exactly (untrimmed, case counts) to become null.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The label used for a dimension value that is missing or has no tokens.
UNKNOWN = "Unknown"

# Separators between the values of a multi-valued label cell: runs of these characters.
_SEPARATORS = "/,;\n\r"
LABEL_SEPARATORS = f"[{_SEPARATORS}]"

# White space as Python's str.strip() sees it: tab, line feed, vertical tab, form feed,
# carriage return, the information separators U+001C..U+001F, space, U+0085, no-break
# space, U+1680, U+2000..U+200A, line and paragraph separators, U+202F, U+205F and the
# ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regular-expression class, for the places a regex is needed.
_WS_CLASS = r"[\s\x{1c}-\x{1f}]"
# All that stands between two labels: separators with the white space and empty pieces around them.
_BETWEEN_LABELS = f"[{''.join(c for c in WHITESPACE if c not in _SEPARATORS)}]*+[{_SEPARATORS}][{WHITESPACE}{_SEPARATORS}]*+"


def null_markers(c: Column | str) -> Column:
    """Null a cell that is exactly a missing marker; other text is kept as is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*MISSING_MARKERS), c)


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space (tab, no-break and ideographic space too) at both ends.

    btrim with an explicit character set: no regular expression per value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITESPACE))


def clean_note(c: Column | str) -> Column:
    """A note trimmed of white space, or null when it is null or blank."""
    c = F.col(c) if isinstance(c, str) else c
    # Trimming looks at every character of a note, so one that plainly has nothing to remove, as
    # most have, is left as it is.
    return F.when(_is_trimmed(c), c).otherwise(F.nullif(strip_ws(c), F.lit("")))


def _is_trimmed(c: Column) -> Column:
    """True when text plainly has no white space at either end."""
    return _starts_solid(c) & _starts_solid(F.substring(c, -1, 1))


def _starts_solid(c: Column) -> Column:
    """True when text starts with visible ASCII or with a character past the last white space."""
    return ((c >= "!") & (c < "\x7f")) | (c >= "\u3001")


def split_labels(c: Column | str) -> Column:
    """Tokens of a multi-valued label cell, as array<string>.

    Splits at runs of '/', ',', ';', line feed and carriage return, trims each piece of
    Unicode white space and drops empty pieces. A null cell, or one with no pieces
    left, gives the single token 'Unknown'. Repeats and case are kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    unknown = F.array(F.lit(UNKNOWN))
    inner = F.btrim(c, F.lit(WHITESPACE + _SEPARATORS))
    # Most cells hold one label with nothing to trim, which is taken as it is.
    return (F.when(c.isNull(), unknown)
            .when(_is_trimmed(c) & ~c.rlike(LABEL_SEPARATORS), F.array(c))
            .when(inner == "", unknown).otherwise(F.split(F.regexp_replace(inner, _BETWEEN_LABELS, "/"), "/")))


def yields_unknown(c: Column | str) -> Column:
    """True when a label cell produces the token 'Unknown' (missing, blank or listed)."""
    return F.array_contains(split_labels(c), UNKNOWN)


def fold_label(c: Column | str) -> Column:
    """A label with full Unicode case folding and every inner white-space run made one space."""
    c = F.col(c) if isinstance(c, str) else c
    # Full case folding for the scripts in use: a sharp s becomes two letters, and a sigma has a
    # form of its own at the end of a word. (Spark drops an upper() inside a lower().)
    folded = F.translate(F.replace(F.lower(c), F.lit("ß"), F.lit("ss")), "ς", "σ")
    return F.regexp_replace(strip_ws(folded), r"(?U)" + _WS_CLASS + r"+", " ")
