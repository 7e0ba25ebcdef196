"""Alignments equal those found by walking through both token lists of each text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ridewise.llm import token_alignment
from ridewise.llm.token_alignment import Rows, alignment_summary, token_groups


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES))


def groups_of(text, tokenizers):
    """Groups of (first ids, second ids), or none where a tokenizer changes the text."""
    a, b = tokenizers
    if not text:
        return []
    shown = {**{i: chr(i) for i in [*range(33, 127), *range(161, 173), *range(174, 256)]}}
    rest = [i for i in range(256) if i not in shown]
    value = {c: i for i, c in shown.items()} | {chr(256 + n): i for n, i in enumerate(rest)}
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    bytes_a = [bytes(value[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
               b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(ids_a):
        group_a, group_b = [ids_a[i]], [ids_b[j]]
        at_a, at_b = len(bytes_a[i]), len(bytes_b[j])
        i, j = i + 1, j + 1
        while at_a != at_b:
            if at_a < at_b:
                group_a.append(ids_a[i])
                at_a, i = at_a + len(bytes_a[i]), i + 1
            else:
                group_b.append(ids_b[j])
                at_b, j = at_b + len(bytes_b[j]), j + 1
        groups.append((group_a, group_b))
    return groups


def expected(texts, tokenizers):
    found = [groups_of(text, tokenizers) for text in texts]
    links = [Counter((a, b) for group in groups for a in group[0] for b in group[1]) for groups in found]
    held = Counter(pair for counts in links for pair in counts)
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    rows = []
    for doc_id, (groups, counts) in enumerate(zip(found, links)):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups),
                     sum(counts.values()), sum(n for p, n in counts.items() if held[p] == best[p[0]]),
                     sum(n * held[p] for p, n in counts.items()),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return rows


# Some texts hold odd characters or a special token's string on purpose.
TEXTS = [None, "", " ", "one", "Same text twice.", "Same text twice.", "a ▁ mark", "  two  blanks \n\n end ",
         "<|endoftext|> and <s> are text", "naïve café Straße 漢字かな 🙂🙂 ½ \x00", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
         "internationalisation " * 50, "x" * 5000]


@pytest.mark.parametrize("batch, products, share", [(262_144, 2_000_000, 1 / 500_000), (40, 30, 1 / 50), (1, 1, 2)])
def test_equals_walking_through_tokens(documents, tokenizers, monkeypatch, batch, products, share):
    monkeypatch.setattr(token_alignment, "BATCH_CHARS", batch)
    monkeypatch.setattr(token_alignment, "HELD_PRODUCTS", products)
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", share)
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice(["th", "e", " ", " ", "ing", "é", "1", ".", "\n"]) for _ in range(200))
                     for _ in range(30)]
    table = documents(texts).withColumnRenamed("lang", "row").withColumnRenamed("source", "pairs")
    assert sorted(map(tuple, alignment_summary(table).collect())) == expected(texts, tokenizers)


def test_long_text_is_aligned_in_pieces(documents, tokenizers):
    text = "Words of a long text, with  blanks and nüances. " * 6000
    assert [tuple(r) for r in alignment_summary(documents([text])).collect()] == expected([text], tokenizers)


def test_empty_table(documents):
    assert alignment_summary(documents([])).count() == 0


def test_products_and_groups():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 3, (7, 9)), rng.integers(0, 3, (9, 5))
    sparse = [Rows.summed(np.flatnonzero(m), m[m > 0], *m.shape) for m in (left, right)]
    product = sparse[0].times(sparse[1], 5)
    dense = np.zeros((7, 5), int)
    dense[np.repeat(np.arange(7), np.diff(product.starts)), product.columns] = product.values
    assert (dense == left @ right).all()
    a, b = token_groups(np.array([2, 3, 1, 4]), np.array([5, 2, 3]))
    assert a.tolist() == [0, 0, 1, 1] and b.tolist() == [0, 1, 1]
