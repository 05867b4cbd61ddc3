"""Removes passages that an earlier document already holds.

The order of all suffixes of a corpus would show every repeated passage, but a
full suffix array is many times the size of the text.  Prefix-free parsing
avoids it.  A rolling hash picks trigger strings, and these cut every text into
phrases.  Repeated text gives repeated phrases, so only the dictionary of
distinct phrases has to be compared in detail.

Matches have a fixed length, so each phrase carries the ``length - 1`` bytes
after it.  Every string of that length then lies inside one phrase, and two
equal strings always lie in phrases with the same trigger.  Work goes from
coarse to fine:

1. Each block of documents sends its distinct phrases to buckets by trigger.
   A bucket tells which phrases an earlier block has, and which triggers start
   several different phrases.
2. A phrase that an earlier document has is removed whole.  Only the first
   copies of phrases that share a trigger with a different phrase are compared
   string by string, again through buckets.
3. Each block turns the answers into spans and cuts them out.

Documents are dealt to blocks of equal size by ranges of their id, so an earlier block holds
smaller ids and no ids need to travel.  Blocks send each distinct key once: a
passage that a third of all documents hold is one key per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.blocks import block_count, bucket_bits, by_bucket, id_ranges, numbers, packed, unpacked
from gaugeflow.llm.hashing import mixed, string_hashes, window_minimum

TRIGGER = 20
TRIGGER_BITS = np.uint64(0xFFFFFFFF00000000)
HALF = np.uint64(32)
BLOCK_BYTES = 6 << 20
CHUNK = 1 << 14
MESSAGE = "bucket int, block int, data binary"
PHRASE_MESSAGE = MESSAGE + ", rest binary"
ANSWER = "block int, bucket int, data binary"
RESULT = ("doc_id long, known boolean, others string, n_bytes long, "
          "spans array<struct<start:long,stop:long>>, kept binary")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 50, block_bytes: int = BLOCK_BYTES, others: tuple[str, ...] = ()) -> DataFrame:
    """Cuts out each byte covered by a ``length``-byte string that also starts in an earlier document.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the
    maximal removed byte ranges, half-open), ``kept`` (the remaining bytes) and the
    columns named in ``others``, unchanged.
    Texts are compared as UTF-8 bytes, and strings are judged on the input, not
    on what is left.  A null text is empty.  Rows with equal ids never remove
    each other.  A null id counts as the largest.  An empty table gives no rows.
    """
    if length < TRIGGER:
        raise ValueError(f"length must be at least {TRIGGER}")
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.col(id_col).isNotNull().alias("known"),
        F.to_json(F.struct(*others) if others else F.struct(F.lit(0).alias("none"))).alias("others"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    blocks = block_count(rows, "text", block_bytes)
    bits = bucket_bits(blocks)
    dealt = rows.withColumn("block", id_ranges(rows, "id", "text", blocks, block_bytes)).repartition(blocks, "block")

    def send_phrases(pdf: pd.DataFrame) -> pd.DataFrame:
        block = Block(pdf, length)
        return packed(block.number, block.sent_phrases, bits, rest=block.sent_rest)

    def send_strings(docs_pdf: pd.DataFrame, phrases: pd.DataFrame) -> pd.DataFrame:
        block = Block(docs_pdf, length)
        block.settle_phrases(by_bucket(phrases))
        return packed(block.number, block.sent_strings, bits)

    def cut(docs_pdf: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(docs_pdf, length)
        block.settle_phrases(by_bucket(answers[~answers["fine"]]))
        block.settle_strings(by_bucket(answers[answers["fine"]]))
        return block.result()

    by_block = dealt.groupBy("block")
    phrases = (by_block.applyInPandas(send_phrases, PHRASE_MESSAGE)
               .groupBy("bucket").applyInPandas(answer_phrases, ANSWER))
    strings = (by_block.cogroup(phrases.groupBy("block")).applyInPandas(send_strings, MESSAGE)
               .groupBy("bucket").applyInPandas(answer_strings, ANSWER))
    answers = (phrases.withColumn("fine", F.lit(False))
               .unionByName(strings.withColumn("fine", F.lit(True))))
    result = by_block.cogroup(answers.groupBy("block")).applyInPandas(cut, RESULT)
    restored = F.from_json("others", docs.select(*others).schema)
    return result.withColumn("others", restored if others else F.lit(None)).select(
        F.when(F.col("known"), F.col("doc_id")).alias("doc_id"), "n_bytes", "spans", "kept",
        *(F.col("others")[name].alias(name) for name in others))


class Block:
    """The phrases of one block of documents, in the same order whenever it is built again."""

    def __init__(self, pdf: pd.DataFrame, length: int):
        self.length = length
        self.docs = pdf.sort_values("id", kind="stable")
        self.number = int(pdf["block"].iloc[0]) if len(pdf) else 0
        texts = self.docs["text"].tolist()
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.ids = self.docs["id"].to_numpy()
        self.start, self.size, trigger, content = phrases_of(self.text, self.starts, length)
        self.owner = self.ids[self.document_at(self.start)]

        order = np.lexsort((content, trigger))
        trigger, content = trigger[order], content[order]
        new = changes(trigger) | changes(content)
        self.phrase = np.empty(len(order), np.int64)
        self.phrase[order] = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        # documents are sorted by id, so the first copy has the smallest one
        self.first_owner = self.owner[np.minimum.reduceat(order, first)] if len(first) else self.owner
        trigger, content = trigger[first], content[first]
        again = ~changes(trigger)
        self.shared_trigger = again | np.append(again[1:], False)[:len(again)]

        # A trigger with several phrases here is one marker; its phrases travel by content.
        # The key of any other phrase has room for half of its content hash, the rest goes beside it.
        markers = trigger[self.shared_trigger & ~again]
        keys = np.concatenate([np.where(self.shared_trigger, content, trigger | content >> HALF), markers])
        rest = np.concatenate([np.where(self.shared_trigger, np.uint64(0), content & ~TRIGGER_BITS),
                               np.zeros_like(markers)])
        self.sent_order = np.argsort(keys)
        self.sent_phrases, self.sent_rest = keys[self.sent_order], rest[self.sent_order]

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def settle_phrases(self, answers: list[bytes]) -> None:
        """Takes the buckets' answers and lists the strings that still need comparing."""
        flags = np.zeros(len(self.sent_order), np.uint8)
        flags[self.sent_order] = np.frombuffer(b"".join(answers), np.uint8)
        flags = flags[:len(self.first_owner)]
        earlier = (flags & 1 > 0)[self.phrase] | (self.first_owner[self.phrase] < self.owner)
        open_ = ~earlier & (self.shared_trigger | (flags & 2 > 0))[self.phrase]
        self.covered = spread(self.start[earlier], self.size[earlier], len(self.text))
        wanted = spread(self.start[open_], self.size[open_], len(self.text))
        self.places, strings = strings_at(self.text, wanted, self.length)
        order = np.argsort(strings)
        strings = strings[order]
        new = changes(strings)
        self.string = np.empty(len(order), np.int64)
        self.string[order] = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        self.sent_strings = strings[first]
        owner = self.ids[self.document_at(self.places)]
        first_owner = owner[np.minimum.reduceat(order, first)] if len(first) else owner
        self.later_copy = first_owner[self.string] < owner

    def settle_strings(self, answers: list[bytes]) -> None:
        earlier = np.frombuffer(b"".join(answers), np.uint8) > 0
        self.covered[self.places[earlier[self.string] | self.later_copy]] = True

    def result(self) -> pd.DataFrame:
        edges = np.flatnonzero(np.diff(np.concatenate([[0], self.covered.view(np.int8), [0]])))
        start, stop = edges[::2], edges[1::2] + self.length - 1
        document = self.document_at(start)
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] > stop[:-1]) | (document[1:] != document[:-1])
        last = np.append(new[1:], True)[:len(new)]
        start, stop, document = start[new], stop[last], document[new]
        bounds = np.searchsorted(document, np.arange(len(self.docs) + 1))
        spans, kept = [], []
        for k, text in enumerate(self.docs["text"]):
            own = slice(bounds[k], bounds[k + 1])
            cuts = [(int(a), int(b)) for a, b in zip(start[own] - self.starts[k],
                                                     stop[own] - self.starts[k], strict=True)]
            spans.append([{"start": a, "stop": b} for a, b in cuts])
            kept.append(b"".join(text[a:b] for a, b in between(cuts, len(text))))
        return pd.DataFrame({"doc_id": self.ids, "known": self.docs["known"].to_numpy(),
                             "others": self.docs["others"].to_numpy(),
                             "n_bytes": np.diff(self.starts), "spans": spans, "kept": kept})


def phrases_of(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of strings, trigger hash and content hash of every phrase.

    The trigger of a string is the part of ``TRIGGER`` bytes with the smallest
    hash; neighbouring strings with the same trigger form a phrase.  The hash of the
    trigger fills the upper half of 64 bits.  The hash of the content has all 64 and
    sums the hashes of the phrase's strings.
    """
    found = []
    inside = np.ones(len(text), bool)
    inside[reach(starts[1:], length - 1, starts[:-1])] = False
    for low, high in chunks(len(text) - length + 1):
        strings, parts = string_hashes(text[low:high + length - 1], (length, TRIGGER), CHUNK + length)
        trigger = window_minimum(parts, length - TRIGGER + 1)
        valid = inside[low:high]
        cut = np.flatnonzero(changes(trigger) | changes(valid))
        content = np.add.reduceat(mixed(strings), cut)
        size = np.diff(np.append(cut, high - low))
        use = valid[cut]
        found.append((cut[use] + low, size[use], mixed(trigger[cut[use]]) & TRIGGER_BITS, mixed(content[use])))
    if not found:
        return (*np.zeros((2, 0), np.int64), *np.zeros((2, 0), np.uint64))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def strings_at(text: np.ndarray, wanted: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The marked positions and the hashes of the strings that start there."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for low, high in chunks(len(text) - length + 1):
        here = np.flatnonzero(wanted[low:high])
        if len(here):
            places.append(here + low)
            strings, = string_hashes(text[low:high + length - 1], (length,), CHUNK + length)
            hashes.append(mixed(strings[here]))
    return np.concatenate(places), np.concatenate(hashes)


def chunks(n: int) -> Iterator[tuple[int, int]]:
    """Ranges of positions that are small enough for the processor's cache."""
    return ((low, min(n, low + CHUNK)) for low in range(0, n, CHUNK))


def answer_phrases(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per phrase: 1 if an earlier block has it, plus 2 if its trigger starts other phrases too."""
    pdf, keys, sizes = unpacked(pdf)
    rest = np.concatenate([numbers(data) for data in pdf["rest"]])
    order = np.lexsort((rest, keys))
    new = changes(keys[order]) | changes(rest[order])
    new_trigger = changes(keys[order] & TRIGGER_BITS)
    group = np.cumsum(new_trigger) - 1
    several = np.bincount(group[new])[group] > 1
    flags = np.empty(len(order), np.uint8)
    flags[order] = later_copies(order, new) + 2 * several
    return answers(pdf, flags, sizes)


def answer_strings(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per string: 1 if an earlier block has it."""
    pdf, keys, sizes = unpacked(pdf)
    order = np.argsort(keys)
    flags = np.empty(len(order), np.uint8)
    flags[order] = later_copies(order, changes(keys[order]))
    return answers(pdf, flags, sizes)


def later_copies(order: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For keys sorted by ``order``, whether the same key stood further ahead before."""
    return order != np.minimum.reduceat(order, np.flatnonzero(new))[np.cumsum(new) - 1]


def answers(pdf: pd.DataFrame, flags: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
    parts = np.split(flags, np.cumsum(sizes)[:-1])
    return pd.DataFrame({"block": pdf["block"].to_numpy(), "bucket": pdf["bucket"].to_numpy(),
                         "data": [part.tobytes() for part in parts]})


def changes(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it, and at the first."""
    out = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=out[1:])
    return out


def reach(ends: np.ndarray, width: int, floors: np.ndarray) -> np.ndarray:
    """All positions up to ``width`` before each end, none before its floor."""
    positions = ends[:, None] - np.arange(1, width + 1)
    return positions[positions >= floors[:, None]]


def spread(starts: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """Marks the positions of ranges that do not overlap."""
    steps = np.zeros(n + 1, np.int8)
    steps[starts] += 1
    steps[starts + sizes] -= 1
    return np.cumsum(steps[:n], dtype=np.int8).view(bool)


def between(cuts: list[tuple[int, int]], n: int) -> Iterator[tuple[int, int]]:
    at = 0
    for start, stop in cuts:
        yield at, start
        at = stop
    yield at, n
