"""Pieces hold the tokenizer's own tokens, and sequences hold pieces without gaps."""

import os
import random

import numpy as np
import pytest

from gaugeflow.llm import packing


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_apart_give_the_same_tokens():
    words = packing.WordTokens(tokenizer_file())
    signs = ["a", "B", "é", "é", "Σ", "İ", "'", "'s", ".", ",", "!", " ", "  ", "\n", "\t", "\x1c", " ", "1", "日", "_"]
    chosen = random.Random(1)
    for _ in range(3000):
        text = "".join(chosen.choices(signs, k=chosen.randrange(12)))
        words.learn([text])
        assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("lengths,group_rows", [
    ([10] * 3 + [4, 3, 3, 9, 1], 100), (list(range(1, 11)) * 60, 64), ([7] * 50, 8), ([], 8)])
def test_sequences_are_full_and_gapless(spark, monkeypatch, lengths, group_rows):
    monkeypatch.setattr(packing, "GROUP_ROWS", group_rows)
    pieces = spark.createDataFrame([(1, length, "same") for length in lengths], "doc_id long, length long, row_name string")
    found = packing.pack(pieces, 10).collect()
    assert sorted(r.length for r in found) == sorted(lengths)
    sequences = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(end <= 10 for end in sequences.values())
    least = len(lengths) if set(lengths) == {7} else -(-sum(lengths) // 10)
    # tiny groups cannot all have pieces that match
    assert least <= len(sequences) <= 1.03 * least


@pytest.mark.parametrize("sequences,left", [
    ([[6, 3], [7], [4]], 2),       # 4 for 3, then 3 moves over
    ([[5, 4], [8], [3, 3, 2]], 3),  # 3 and 2 for 4
    ([[9], [9], [9]], 3)])
def test_exchanges_raise_the_squared_fill(sequences, left):
    lengths = np.array([length for sequence in sequences for length in sequence])
    bins = np.array([k for k, sequence in enumerate(sequences) for _ in sequence])
    before, after = (np.bincount(numbers, lengths) for numbers in (bins, packing.improved(lengths, bins, 10)))
    assert after.max() <= 10 and len(after) == left
    assert (after**2).sum() > (before**2).sum() or sequences == [[9], [9], [9]]
