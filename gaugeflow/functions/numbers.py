"""Reading stored text as a 32-bit float.

A value is a number when, after trimming leading and trailing characters up to
U+0020, it is an optional sign followed by decimal digits with at most one '.'
(at least one digit) and an optional exponent, or a NaN or infinity spelling
('nan', 'inf', 'infinity' in any case, optional sign).  Hexadecimal text, type
suffixes such as '1f' and words such as 'on' or 'null' are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_EDGE = r"[\x00-\x20]*"
NUMBER_PATTERN = (r"\A" + _EDGE +
                  r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
                  r"|(?i:nan|inf|infinity))" + _EDGE + r"\z")


def is_number(raw: Column) -> Column:
    """True when ``raw`` is a number; false for null or any other text."""
    return F.coalesce(raw.rlike(NUMBER_PATTERN), F.lit(False))


def to_float32(raw: Column) -> Column:
    """The number rounded to the nearest 32-bit float; null when not a number.

    Spark's string-to-float cast already trims characters up to U+0020, rounds
    decimal text directly to the nearest float and reads every infinity
    spelling; only signed NaN spellings need help.  The pattern check keeps
    out what the cast would also accept ('1f', '1d').
    """
    return (F.when(~is_number(raw), F.lit(None).cast("float"))
            .when(F.lower(raw).contains("nan"), F.lit(float("nan")).cast("float"))
            .otherwise(raw.try_cast("float")))


def float32_or_fail(raw: Column, context: Column | str = "value") -> Column:
    """Like :func:`to_float32` but a non-number raises an error in the task."""
    label = F.lit(context) if isinstance(context, str) else context
    return F.when(is_number(raw), to_float32(raw)).otherwise(
        F.raise_error(F.concat(F.lit("not a number in "), label, F.lit(": "),
                               F.coalesce(raw, F.lit("null")))).cast("float"))
