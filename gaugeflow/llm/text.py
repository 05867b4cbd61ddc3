"""Text columns as bytes, and words as most operators see them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = ord(" ")
#: Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else SPACE
                   for b in range(256))


def id_and_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text``; a null text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters and digits in lower case; every character beyond ASCII counts as a letter."""
    return text.translate(WORD_BYTES).split()
