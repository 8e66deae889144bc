"""Tokens of text lines: split at single U+0020 spaces, blank tokens detected."""

from __future__ import annotations

from pyspark.sql import Column

from telemetra.functions.fields import java_split

#: Empty or only whitespace as ``Character.isWhitespace`` defines it: space,
#: tab, line feed, vertical tab, form feed, carriage return, U+001C-U+001F and
#: Unicode space, line and paragraph separators except the no-break spaces
#: U+00A0, U+2007 and U+202F.
BLANK_PATTERN = r"\A\p{javaWhitespace}*\z"


def split_tokens(line: Column) -> Column:
    """Tokens of a line split at every single space; trailing empty tokens dropped.

    Leading and inner empty tokens stay; an empty line gives one empty token
    and a line of spaces gives none. Tabs and other spaces do not split.
    """
    return java_split(line, " ")


def is_blank(token: Column) -> Column:
    """True for an empty token or one made only of whitespace characters."""
    return token.rlike(BLANK_PATTERN)
