"""Parsing of message payloads.

A payload is ``<key>,<family>:<sensor>,<metric>:<value>[,<metric>:<value>...]``.
Trailing commas are ignored.  The key must be a non-negative decimal integer
that fits a signed 64-bit long; the series field and every pair need a ``:``
followed by a character other than ``:``.  Anything after a second ``:`` in a
field is ignored, and nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Reject reasons, in the order the rules are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_KEY = "bad_key"
BAD_SERIES = "bad_series"
BAD_PAIR = "bad_pair"
UNKNOWN_FAMILY = "unknown_family"
REJECT_REASONS = [TOO_FEW_FIELDS, BAD_KEY, BAD_SERIES, BAD_PAIR, UNKNOWN_FAMILY]

SECONDS_PER_DAY = 86400

_DIGITS = r"\A[0-9]+\z"         # ASCII digits only, whole text
# A field lacks a value when every ':' in it is followed by another ':' or by
# the end of the field, i.e. the whole field is ``[^:,]*:*``.
_NO_VALUE_FIELD = r"\A[^:,]*+:*+\z"
_NO_VALUE_PAIR = r",[^:,]*+:*+(?=,|\z)"
_AT_LEAST_THREE = r"\A[^,]*+,[^,]*+,"
# A key that fits a long whatever its digits, then a series and pairs that all have a value.
_STORABLE = r"\A[0-9]{1,18}(?:,[^:,]*+:++[^:,][^,]*+){2,}+\z"


def clean_payload(payload: Column) -> Column:
    """The payload without trailing commas (the regex only runs when there is one)."""
    return F.when(payload.endswith(","), F.regexp_replace(payload, r",+\z", "")) \
        .otherwise(payload)


def payload_fields(cleaned: Column) -> Column:
    """The comma-separated fields of a cleaned payload."""
    return F.split(cleaned, ",", -1)


def key_of(field: Column) -> Column:
    """The reading key as a long, or null when it is not storable."""
    return F.when(field.rlike(_DIGITS), field.try_cast("bigint"))


def before_first_colon(field: Column) -> Column:
    return F.substring_index(field, ":", 1)


def second_part(field: Column) -> Column:
    """Text between the first and second ':' of a field that holds a ':'."""
    return F.substring_index(F.substring_index(field, ":", 2), ":", -1)


def family_declared(family: Column, declared) -> Column:
    """Whether ``family`` is declared, from a family list or a boolean column."""
    if isinstance(declared, Column):
        return F.coalesce(declared, F.lit(False))
    return F.coalesce(family.isin(list(declared)), F.lit(False))


def family_of(cleaned: Column) -> Column:
    """The family of a cleaned payload: field 1 up to its first ':'."""
    return before_first_colon(F.substring_index(F.substring_index(cleaned, ",", 2), ",", -1))


def message_fields(cleaned: Column) -> dict[str, Column]:
    """Key, family and sensor of a cleaned payload."""
    series = F.substring_index(F.substring_index(cleaned, ",", 2), ",", -1)
    return {"ts": key_of(F.substring_index(cleaned, ",", 1)), "family": before_first_colon(series),
            "sensor": second_part(series)}


def classify_columns(cleaned: Column, declared) -> dict[str, Column]:
    """Key, family, sensor and reject reason of a cleaned payload.

    Each rule is one regular expression over the cleaned text rather than a
    loop over split fields, which keeps the check cheap for probes sending
    dozens of pairs.  The reason is null for a storable payload.  Nearly all
    payloads are storable, which one expression tells; the rules are then skipped.
    """
    fields = message_fields(cleaned)
    ts, family = fields["ts"], fields["family"]
    f1 = F.substring_index(F.substring_index(cleaned, ",", 2), ",", -1)
    pairs = F.regexp_replace(cleaned, r"\A[^,]*+,[^,]*+", "")
    known = family_declared(family, declared)
    reason = (F.when(cleaned.rlike(_STORABLE) & known, F.lit(None).cast("string"))
              .when(cleaned.isNull() | ~cleaned.rlike(_AT_LEAST_THREE), F.lit(TOO_FEW_FIELDS))
              .when(ts.isNull(), F.lit(BAD_KEY))
              .when(f1.rlike(_NO_VALUE_FIELD), F.lit(BAD_SERIES))
              .when(pairs.rlike(_NO_VALUE_PAIR), F.lit(BAD_PAIR))
              .when(~known, F.lit(UNKNOWN_FAMILY)))
    return fields | {"reason": reason}
