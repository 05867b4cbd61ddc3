"""String splitting with the rules the devices' message format relies on."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# Characters java.lang.Character.isWhitespace accepts: ASCII controls 9-13 and
# 28-31, and the Unicode space, line and paragraph separators other than the
# no-break spaces U+00A0, U+2007 and U+202F.
_JAVA_WHITESPACE = set(
    "\t\n\u000b\f\r\u001c\u001d\u001e\u001f \u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a"
    "\u2028\u2029\u205f\u3000")


def is_blank(text: str | None) -> bool:
    """Null, empty or made only of whitespace characters."""
    return text is None or all(ch in _JAVA_WHITESPACE for ch in text)


def split_dropping_trailing(text: str, sep: str) -> list[str]:
    """Split on a literal separator and drop trailing empty parts.

    The empty string gives one empty part; a string made only of separators
    gives no part at all.
    """
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def split_dropping_trailing_col(col: Column, sep: str) -> Column:
    """Column form of :func:`split_dropping_trailing` for a one-character separator."""
    parts = F.split(col, re.escape(sep), -1)
    last_kept = F.array_position(
        F.transform(F.reverse(parts), lambda x: x != F.lit("")), True)
    kept = F.when(last_kept == 0, F.array().cast("array<string>")).otherwise(
        F.slice(parts, 1, F.size(parts) - last_kept + 1))
    return F.when(col == "", F.array(F.lit(""))).otherwise(kept)


def blank_col(col: Column) -> Column:
    """True when the text is empty or only whitespace (java.lang rules)."""
    return col.isNull() | col.rlike(r"\A\p{javaWhitespace}*\z")
