"""Tokenizer expressions shared by the text jobs.

Three modes exist because the text jobs split lines in three
different ways, and each mode's quirks are part of its results:

``whitespace``
    Runs of space, tab, LF, VT, FF and CR separate. Trailing separators are
    dropped first; a leading separator yields an empty first token; an empty
    line yields one empty token and a separator-only line yields none.
``space``
    Every single U+0020 separates, so adjacent spaces yield empty tokens.
    Trailing spaces, empty lines and space-only lines behave as above.
``blank``
    Runs of space and tab separate and an empty token is never produced.

No-break, ideographic and other Unicode spaces never separate in any mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator classes per mode (Java regex syntax, ASCII only).
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
SPACE_CLASS = " "
BLANK_CLASS = "[ \\t]"

MODES = ("whitespace", "space", "blank")


def tokenize(line: Column | str, mode: str = "whitespace", lowercase: bool = False) -> Column:
    """Array of the tokens of ``line`` under ``mode``; optionally lower-cased first."""
    c = F.col(line) if isinstance(line, str) else line
    if lowercase:
        c = F.lower(c)
    if mode == "blank":
        return F.array_remove(F.split(c, BLANK_CLASS + "+", -1), "")
    if mode == "whitespace":
        sep = WHITESPACE_CLASS + "+"
    elif mode == "space":
        sep = SPACE_CLASS
    else:
        raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")
    trimmed = F.rtrim(c, F.lit(" \t\n\x0b\f\r" if mode == "whitespace" else " "))
    empty = F.array().cast("array<string>")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", empty)
        .otherwise(F.split(trimmed, sep, -1))
    )


def code_points(word: Column | str) -> Column:
    """Array of the Unicode code points of ``word`` as one-character strings."""
    c = F.col(word) if isinstance(word, str) else word
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, "", -1))
