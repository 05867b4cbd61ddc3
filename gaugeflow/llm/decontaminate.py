"""Finds benchmark passages in documents by Wu-Manber multi-pattern search.

Patterns are windows of consecutive benchmark words.  For each group of
patterns of similar length a shift table says, for a block of bytes, how far the
search may jump because no pattern has that block nearer to its end.  Only
where the jump is zero, the bytes before it select patterns from a hash bucket,
and a direct comparison decides.  The search advances from many places of a text
at once, so that each step is one array operation.

The benchmark is the query set; it is read in blocks of ``BLOCK_BYTES``, so it
may be of any size, and documents are read in place, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.hashing import GOLDEN
from gaugeflow.llm.text import SPACE, id_and_bytes, words_of

WINDOW = 13
BLOCK_BYTES = 1 << 20
TABLE_BITS = 18
LANE = 2048
PIECE = 4 << 20
RESULT = pa.schema([("doc_id", pa.int64()), ("text", pa.binary()), ("hit", pa.binary()),
                    ("items", pa.list_(pa.int64()))])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Returns ``doc_id``, ``n_words``, ``n_hit`` and ``items`` for every document.

    ``n_hit`` counts the document words inside any occurrence of ``window``
    consecutive words of a benchmark item; an item with fewer words is one
    window.  ``items`` lists the ids of the items with an occurrence, each once.
    Words are runs of letters and digits in lower case.  Null and empty texts
    have no words; items without an id mark words but are not listed.  An empty
    benchmark hits nothing, and an empty table gives no rows.
    """
    items = id_and_bytes(benchmark, item_col, item_text_col)
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))
    rows = id_and_bytes(docs, id_col, text_col).select(
        "doc_id", "text", F.lit(None).cast("binary").alias("hit"),
        F.array().cast("array<long>").alias("items"))
    for block in range(blocks):
        queries = [(row.doc_id, bytes(row.text)) for row in items.where(number == block).collect()]
        rows = rows.mapInArrow(searcher(queries, window, keep_text=block < blocks - 1),
                               "doc_id long, text binary, hit binary, items array<long>")
    # one byte per word, 1 where it was hit
    hit = F.decode("hit", "US-ASCII")
    return rows.select("doc_id", F.length("hit").cast("long").alias("n_words"),
                       F.length(F.regexp_replace(hit, "0", "")).cast("long").alias("n_hit"), "items")


def searcher(queries: list[tuple[int | None, bytes]], window: int, keep_text: bool):
    """A batch function that adds the occurrences of one block of benchmark items."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = pattern_groups(queries, window)
        for batch in batches:
            for rows in pieces(batch):
                texts = rows["text"].to_pylist()
                hits, items = occurrences([words_of(text) for text in texts], groups,
                                          rows["hit"].to_pylist(), rows["items"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["text"] if keep_text else pa.nulls(len(texts), pa.binary()),
                     pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.int64()))], schema=RESULT)

    return search


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``PIECE`` bytes of text; a longer text is one slice."""
    sizes = np.array([len(text) for text in batch["text"].to_pylist()], np.int64)
    numbers = np.cumsum(sizes) // PIECE
    edges = np.flatnonzero(np.diff(numbers, prepend=-1, append=numbers[-1:] + 1)) if len(sizes) else []
    for start, stop in zip(edges[:-1], edges[1:], strict=True):
        yield batch.slice(start, stop - start)


def pattern_groups(queries: list[tuple[int | None, bytes]], window: int) -> list[PatternGroup]:
    """All distinct windows, in groups whose lengths differ by less than a factor of two."""
    patterns: dict[bytes, set] = defaultdict(set)
    widths = {}
    for item, text in queries:
        words = words_of(text)
        width = min(window, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            pattern = b" %b " % b" ".join(words[start:start + width])
            patterns[pattern].add(item)
            widths[pattern] = width
    groups = defaultdict(list)
    for pattern, items in patterns.items():
        groups[len(pattern).bit_length()].append((pattern, widths[pattern], items - {None}))
    return [PatternGroup(group) for group in groups.values()]


class PatternGroup:
    """Shift table and hash buckets of patterns of similar length."""

    def __init__(self, patterns: list[tuple[bytes, int, set]]):
        self.length = min(len(pattern) for pattern, _, _ in patterns)
        self.block = min(8, (self.length + 1) // 2)
        self.mask = np.uint64(2 ** (8 * self.block) - 1)
        self.buckets = defaultdict(list)
        for pattern in patterns:
            self.buckets[pattern[0][:self.length]].append(pattern)
        heads = np.frombuffer(b"".join(self.buckets), np.uint8).reshape(-1, self.length)
        self.shift = np.full(2**TABLE_BITS, self.length - self.block + 1, np.int64)
        for end in range(self.block, self.length + 1):
            blocks = np.zeros((len(heads), 8), np.uint8)
            blocks[:, :self.block] = heads[:, end - self.block:end]
            self.shift[self.slot(blocks.view("<u8")[:, 0])] = self.length - end

    def slot(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks & self.mask) * np.uint64(GOLDEN)) >> np.uint64(64 - TABLE_BITS)

    def candidates(self, text: bytes) -> np.ndarray:
        """Starts of all places where the shift table cannot rule out a pattern."""
        size = len(text)
        blocks = np.ndarray((size,), "<u8", text + bytes(8), strides=(1,))
        # each lane looks for patterns whose head ends inside its own stretch
        at = np.arange(self.length, size + 1, LANE)
        stop = np.minimum(at + LANE, size + 1)
        found = [np.zeros(0, np.int64)]
        while len(at):
            jump = self.shift[self.slot(blocks[at - self.block])]
            found.append(at[jump == 0] - self.length)
            at = at + np.maximum(jump, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        return np.concatenate(found)

    def matches(self, text: bytes) -> Iterator[tuple[int, int, set]]:
        """Start, number of words and items of each occurrence."""
        for start in self.candidates(text).tolist():
            for pattern, width, items in self.buckets.get(text[start:start + self.length], ()):
                if text.startswith(pattern, start):
                    yield start, width, items


def occurrences(documents: list[list[bytes]], groups: list[PatternGroup], earlier: list[bytes | None],
                known: list[list[int]]) -> tuple[list[bytes], list[list[int]]]:
    """Per document, a byte for each word (``1`` where hit) and the ids of the items found."""
    # two spaces part the documents, so no pattern reaches across
    text = b"".join(b" %b " % b" ".join(words) for words in documents)
    counts = np.array([max(len(words), 1) + 1 for words in documents])
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == SPACE)
    first = np.concatenate([[0], np.cumsum(counts)])
    steps = np.zeros(len(spaces) + 1, np.int64)
    items = [set(ids) for ids in known]
    for group in groups:
        for start, width, found in group.matches(text):
            space = int(np.searchsorted(spaces, start))
            steps[space] += 1
            steps[space + width] -= 1
            items[int(np.searchsorted(first, space, side="right")) - 1] |= found
    hit = np.where(np.cumsum(steps[:-1]) > 0, ord("1"), ord("0")).astype(np.uint8)
    hits = []
    for k, words in enumerate(documents):
        own = hit[first[k]:first[k] + len(words)]
        if earlier[k] is not None:
            own = np.maximum(own, np.frombuffer(earlier[k], np.uint8))
        hits.append(own.tobytes())
    return hits, [sorted(ids) for ids in items]
