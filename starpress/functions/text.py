"""Text expressions with the source system's comparison rules.

The source compares text ignoring letter case and trailing blanks but respecting
accents and leading blanks; ``text_key`` is that comparison as a join/group key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim_blanks(c: str | Column) -> Column:
    """Remove trailing blanks (U+0020 only)."""
    return F.rtrim(_col(c))


def text_key(c: str | Column) -> Column:
    """Key under which spellings differing only in case or trailing blanks are equal."""
    return F.lower(F.rtrim(_col(c)))


def case_fold(c: str | Column) -> Column:
    """The text without differences of letter case: ``STRASSE`` and ``straße`` give ``strasse``.

    Lower case alone keeps letters whose capitals are several letters, or one that they share. So
    the text is put into lower, upper and lower case again. The dotless i stays apart from the
    dotted one meanwhile, and a sigma is the same at the end of a word and within it. A blank at
    the end stands between the steps, as Spark would otherwise join them.
    """
    def apart(x: Column) -> Column:
        return F.concat(x, F.lit(" "))

    upper = F.upper(apart(F.lower(F.translate(_col(c), "ı", "\ue131"))))
    folded = F.translate(F.lower(apart(upper)), "\ue131ς", "ıσ")
    return F.substring(folded, F.lit(1), F.char_length(folded) - 2)


def trimmed_length(c: str | Column) -> Column:
    """Characters without trailing blanks (the source's LEN)."""
    return F.char_length(F.rtrim(_col(c)))


def word_count(c: str | Column) -> Column:
    """1 + the number of blanks (U+0020) not at the end of the text.

    Equal to characters without trailing blanks minus non-blank characters plus 1:
    empty text gives 1, double blanks count twice, line breaks and tabs do not
    separate words. A null text gives null.
    """
    text = _col(c)
    blanks = F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))
    trailing = F.char_length(text) - F.char_length(F.rtrim(text))
    return (blanks - trailing + 1).cast("int")


def exceeds_width(c: str | Column, width: int) -> Column:
    """True when the text, without trailing blanks, is longer than ``width`` characters."""
    return trimmed_length(c) > F.lit(width)
