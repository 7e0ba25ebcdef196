"""Packed sequences hold every token once, within their capacity and with little padding."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridewise.llm import packing
from ridewise.llm.token_ids import TokenIds, pieces


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def whole_ids(definition, text):
    return Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids


def test_differencing_gives_near_equal_windows():
    lengths = np.random.default_rng(3).integers(1, 500, 900)
    windows = packing.differenced(lengths, 40)
    sums = np.bincount(windows, lengths, 40)
    assert sums.sum() == lengths.sum()
    assert sums.max() - sums.min() <= 2


@pytest.mark.parametrize("lengths", [
    [], [1], [2048], [2049], [1] * 5000, [1500] * 400, [1025] * 301, [100_000, 3, 2047], [2040] * 50,
    np.random.default_rng(1).lognormal(6, 1.2, 2000).astype(int).tolist()])
def test_windows_hold_each_token_once(lengths):
    windows = packing.packed_windows(lengths)
    covered = defaultdict(int)
    for document, start, length in sorted(piece for window in windows for piece in window):
        assert start == covered[document] and length > 0
        covered[document] += length
    assert [covered[i] for i in range(len(lengths))] == lengths
    assert all(sum(length for *_, length in window) <= packing.CAPACITY for window in windows)


def test_little_padding():
    lengths = np.random.default_rng(2).lognormal(6.3, 1, 700).astype(int).tolist()
    windows = packing.packed_windows(lengths)
    assert len(windows) * packing.CAPACITY <= 1.01 * sum(lengths)


def test_pieces_join_to_the_tokens_of_each_text(spark, documents, definition):
    texts = [None, "", "word", "a special <|endoftext|> inside", "new line\n\n  and blanks   ",
             "long text with many words " * 9000, "x" * 300_000, "é ü 漢字 🙂 " * 40, "twice", "twice"]
    table = documents(texts).withColumnRenamed("lang", "length")
    rows = packing.packed(table, batch_windows=4).collect()
    for doc_id, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*whole_ids(definition, text), packing.END_TOKEN]
        assert {r["doc_tokens"] for r in own} == {len(ids)}
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in map(sorted, sequences.values()):
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist()
        assert sum(p[1] for p in parts) <= packing.CAPACITY


def test_repeated_rows_and_empty_table(documents):
    table = documents(["same text", "same text"], ids=[5, 5])
    assert packing.packed(table).count() == 2
    assert packing.packed(table.filter("false")).count() == 0


def test_text_cut_into_pieces_has_the_same_tokens(definition):
    text = "It's  here: <|endoftext|> x 12 ab\n\ncd  ef é 漢字 gh ij kl " * 30
    for special_as_text in (False, True):
        encoder = TokenIds(definition, special_as_text)
        library = Tokenizer.from_str(definition)
        library.encode_special_tokens = special_as_text
        parts = pieces(text, 20)
        assert len(parts) > 20 and "".join(parts) == text
        ids = np.concatenate([encoder.piece(part) for part in parts]).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
