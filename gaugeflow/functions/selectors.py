"""Series selectors: ``family:qualifier[,family:qualifier...]``.

The list is split on ',' and each selector on ':', both dropping trailing empty
parts.  A selector with fewer than two parts is an error; the first part is the
family, the second the qualifier, and further parts are ignored.  Selectors
with a blank family or an empty qualifier are skipped, and when none remains
every series is selected.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from gaugeflow.functions.text import (blank_col, is_blank, split_dropping_trailing,
                                      split_dropping_trailing_col)


def parse_selectors(text: str | None) -> list[tuple[str, str]] | None:
    """The selected (family, qualifier) pairs, or None for every series.

    Raises ValueError for a missing list or a selector with fewer than two parts.
    """
    if text is None:
        raise ValueError("series selector is missing")
    selected: list[tuple[str, str]] = []
    for selector in split_dropping_trailing(text, ","):
        parts = split_dropping_trailing(selector, ":")
        if len(parts) < 2:
            raise ValueError(f"selector {selector!r} needs family:qualifier")
        family, qualifier = parts[0], parts[1]
        if is_blank(family) or qualifier == "":
            continue
        if (family, qualifier) not in selected:
            selected.append((family, qualifier))
    return selected or None


def byte_order(series: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Series sorted as the store orders cells: family, then qualifier, as UTF-8 bytes."""
    return sorted(series, key=lambda s: (s[0].encode("utf-8"), s[1].encode("utf-8")))


def selectors_col(text: Column) -> dict[str, Column]:
    """Per-row selector parsing for a column of selector lists.

    Returns ``valid`` (false when the list is null or a selector has fewer than
    two parts) and ``series`` (array of struct(family, qualifier) of the kept
    selectors, empty when every series is selected).
    """
    selectors = split_dropping_trailing_col(text, ",")
    parts = F.transform(selectors, lambda s: split_dropping_trailing_col(s, ":"))
    valid = text.isNotNull() & ~F.exists(parts, lambda p: F.size(p) < 2)
    pairs = F.transform(parts, lambda p: F.struct(
        F.get(p, 0).alias("family"), F.get(p, 1).alias("qualifier")))
    kept = F.filter(pairs, lambda s: ~blank_col(s["family"]) & (s["qualifier"] != ""))
    return {"valid": F.coalesce(valid, F.lit(False)), "series": F.array_distinct(kept)}
