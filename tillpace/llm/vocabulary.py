"""Fast use of public tokenizer files, with the results of the tokenizer library.

BPE merges never cross a blank that stands between two visible characters, so huge
texts are encoded in parts that begin there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# One blank between two visible characters: a huge text is handled in parts that begin there.
CUT = re.compile(r"(?<=[!-~]) (?=[!-~])")
PIECE_CHARS = 1 << 18
# Parts kept by a worker, some 100 MB; then it starts afresh.
KEPT_PARTS = 400_000
# Splits a text into the words inside which byte-level merges happen.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes get, in order,
    the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def pieces(text: str) -> Iterator[str]:
    """A text in parts that encode as they do together, so that a huge text needs little memory."""
    begin = 0
    while len(text) - begin > PIECE_CHARS:
        cut = CUT.search(text, begin + PIECE_CHARS)
        if not cut:
            break
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:] if begin else text


class ByteLevelEncoder:
    """Token ids of texts under a byte-level BPE file, as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(map(byte_of.__getitem__, word)): i for word, i in tokenizer.get_vocab(with_added_tokens=False).items() if set(word) <= byte_of.keys()}
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        ranks = {word: i for word, i in ranks.items() if i not in special.values()}
        self.encoding = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        return b"".join(self.encoding.encode_to_numpy(piece, allowed_special="all").astype("<u4").tobytes() for piece in pieces(text))
