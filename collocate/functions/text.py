"""String expressions shared by the record, stage and text-file parsers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.  They follow Java's text rules, because the
n-gram files and saved stages they read were produced by Java programs:

* ``String.trim`` removes every character up to U+0020 (controls included)
  but not NBSP or the byte-order mark;
* ``split("\\s+")`` splits on space, tab, LF, CR, VT and FF, keeps an empty
  first field for leading white space and drops trailing empty fields;
* ``Integer.parseInt`` / ``Long.parseLong`` accept an optional sign and ASCII
  digits only (we do not follow Java's acceptance of non-ASCII digits).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, LF, VT, FF, CR.  Spark regexes are Java regexes, so
# the class is spelled out to keep the meaning independent of the engine.
WS = " \t\n\v\f\r"
WS_CHARS = r" \t\n\x0B\f\r"
WS_RUN = f"[{WS_CHARS}]+"
# White space inside one line of text (line ends are already split off).
LINE_WS_RUN = r"[ \t\x0B\f]+"
# Every character from U+0000 to U+0020: what Java's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))
# An optional sign and ASCII digits, nothing else (\z: true end of input).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# One line end: CR LF, a lone CR or a lone LF.
LINE_END = r"\r\n|\r|\n"


def java_trim(col: Column | str) -> Column:
    """Trim characters up to U+0020 from both ends, like ``String.trim``.

    Trimming a set of characters is slow, and most values have none of them at either end.
    """
    c = _col(col)
    clean = (c >= F.lit("!")) & (F.substring(c, -1, 1) >= F.lit("!"))
    return F.when(clean, c).otherwise(F.trim(c, F.lit(CONTROL_AND_SPACE)))


def split_fields(col: Column | str, pattern: str) -> Column:
    """Split like Java's ``String.split(pattern)``: trailing empty fields go.

    Returns an array; callers use :func:`field_count` for the number of fields
    Java would report and :func:`field` to read one of them.
    """
    return F.split(_col(col), pattern, -1)


def split_on_runs(col: Column | str, usual: str) -> Column:
    """Fields between runs of white space, as :func:`split_fields` gives them for ``WS_RUN``.

    ``usual`` is the one white-space character that most values have between their
    fields.  Where it stands alone and no other occurs, a plain split gives the same
    fields several times faster than the pattern.
    """
    c = _col(col)
    other = "".join(w for w in WS if w != usual)
    return F.when(c.rlike(f"[{other}]|{usual}{usual}"), split_fields(c, WS_RUN)).otherwise(split_fields(c, usual))


def field_count(parts: Column) -> Column:
    """Number of fields after dropping a trailing empty field.

    Splitting on a run pattern leaves at most one trailing empty field, so one
    check is enough.  A lone empty string counts as no field, which only
    matters for inputs already too short for any parser.
    """
    n = F.size(parts)
    return F.when(F.get(parts, n - 1) == F.lit(""), n - 1).otherwise(n)


def field(parts: Column, index: int) -> Column:
    """Zero-based field ``index`` or NULL when absent (never throws)."""
    return F.get(parts, index)


def parse_int(col: Column | str) -> Column:
    """Text to a 32-bit integer, NULL unless it is a sign and ASCII digits."""
    return _parse_integer(_col(col), "int")


def parse_long(col: Column | str) -> Column:
    """Text to a 64-bit integer, NULL unless it is a sign and ASCII digits."""
    return _parse_integer(_col(col), "bigint")


def _parse_integer(c: Column, kind: str) -> Column:
    """A number that prints as ``c`` again needs no look at the pattern."""
    number = c.try_cast(kind)
    return F.when((number.cast("string") == c) | c.rlike(INTEGER_TEXT), number)


def body_lines(col: Column | str) -> Column:
    """Split a file body into lines at LF, CR LF or CR.

    A final line end starts no further line and an empty body has no lines,
    so ``"a\\n"`` gives ``["a"]``, ``"a\\n\\n"`` gives ``["a", ""]`` and
    ``""`` gives ``[]``.
    """
    c = _col(col)
    without_last_end = F.regexp_replace(c, f"(?:{LINE_END})\\z", "")
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(without_last_end, LINE_END, -1)
    )


def line_tokens(col: Column | str) -> Column:
    """Split one line into tokens on runs of space, tab, VT and FF.

    Java ``split`` rules: an empty line is one empty token, a line of white
    space only gives none, leading white space gives one empty token and
    trailing white space gives none.
    """
    c = _col(col)
    right_trimmed = F.regexp_replace(c, f"{LINE_WS_RUN}\\z", "")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(right_trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(right_trimmed, LINE_WS_RUN, -1))
    )


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _fold(words: pd.Series) -> pd.Series:
    return words.map(lambda w: None if w is None else unicodedata.normalize("NFC", w).lower())


def fold_spelling(col: Column | str) -> Column:
    """NFC-normalized, fully lower-cased form of a word.

    Spark has no Unicode normalization function, so this is a vectorized
    pandas UDF (Arrow batches).  It is meant for distinct words after
    aggregation, not for every record.
    """
    return F.pandas_udf(_fold, "string")(_col(col))
