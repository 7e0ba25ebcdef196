"""Token ids of whole texts for a byte-level tokenizer, as its own library gives them.

The ids come from the ``tokenizers`` library's definition file.  Most texts are encoded
by ``tiktoken`` over the same vocabulary, which takes a fifth of the time.  The library
itself encodes the rest: texts with a special token, with a character that Unicode
versions class differently, or too long for tiktoken's splitter.

A long text is cut into pieces before it is encoded, so memory doesn't grow with the
number of its tokens.  Cuts lie before a space between two letters, where every
tokenizer of this kind starts a new pre-token whatever stands on either side.
"""

from __future__ import annotations

import functools
import json
import sys
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from ridewise.llm.byte_pairs import PATTERN

PIECE_CHARS = 65_536
_CUT = regex.compile(r"(?<=\p{L}) (?=\p{L})")


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """``text`` cut at the first safe place after every ``size`` characters."""
    found, start = [], 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        found.append(text[start:cut.start()])
        start = cut.start()
    return [*found, text[start:]]


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others take the characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes of every ordinary token of a byte-level vocabulary."""
    values = byte_values()
    return {i: bytes(values[c] for c in token)
            for token, i in json.loads(definition)["model"]["vocab"].items()}


@functools.lru_cache(maxsize=1)
def _disputed() -> np.ndarray:
    """For each code point, whether Unicode versions class it differently as letter,
    number or space.

    Those unassigned today are among them: a newer version may call them letters.
    """
    def kind(category: str) -> str:
        return category[0] if category[0] in "LNZ" else "other"

    points = [chr(i) for i in range(sys.maxunicode + 1)]
    now = [unicodedata.category(c) for c in points]
    return np.array([n == "Cn" or kind(n) != kind(unicodedata.ucd_3_2_0.category(c))
                     for c, n in zip(points, now)])


def _undisputed(text: str) -> bool:
    return text.isascii() or not _disputed()[np.frombuffer(text.encode("utf-32-le"), "<u4")].any()


class TokenIds:
    """Encodes texts in one worker.

    ``special_as_text`` reads special tokens' strings in a text as ordinary text;
    otherwise they become their tokens, which is the library's default.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = special_as_text
        added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        if any(" " in token for token in added):
            raise ValueError("special tokens with spaces are not supported")
        self.special = () if special_as_text else tuple(added)
        self.fast = tiktoken.Encoding("ids", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            b: i for i, b in token_bytes(definition).items()})

    def _plain(self, text: str) -> bool:
        return (len(text) <= 4 * PIECE_CHARS and not any(s in text for s in self.special)
                and _undisputed(text))

    def piece(self, text: str) -> np.ndarray:
        """Ids of one piece."""
        if self._plain(text):
            return self.fast.encode_to_numpy(text, disallowed_special=())
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    def text(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        found = [self.piece(part) for part in pieces(text)]
        return found[0] if len(found) == 1 else np.concatenate(found)


@functools.lru_cache(maxsize=2)
def shared(definition: str, special_as_text: bool = False) -> TokenIds:
    """The encoder of a worker, built once."""
    return TokenIds(definition, special_as_text)
