"""Token counts with a shortcut for words that are one token.

Before any text is read, every vocabulary string is encoded alone, which proves
which words become a single token. In a text, those words are counted by lookup;
only the rest are merged by the tokenizer.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.llm.vocabulary import KEPT_PARTS, byte_characters, load_tokenizer, pieces

WORD_END = "</w>"
# Splitting is done here for ASCII and the letters of Latin-1; other text goes to the library.
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f"[\\t\\r -~{LETTER}]*")
WORDS = re.compile(f"[{LETTER}]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\\t\\r {LETTER}0-9]+")


class TokenCounter(dict):
    """Counts tokens under a BPE file that lower-cases, drops white space and marks word ends.

    The dictionary holds the counts of parts between blanks that were met before.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.bytes = byte_characters()
        self.single = self.whole_tokens()

    def whole_tokens(self) -> frozenset[str]:
        """Words that encode as exactly one token, proven by encoding every complete vocabulary string."""
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        byte_of = {c: b for b, c in enumerate(self.bytes)}
        written = (w.removesuffix(WORD_END) for w in vocabulary if w.endswith(WORD_END) and w != WORD_END)
        words = [bytes(map(byte_of.__getitem__, w)).decode(errors="replace") for w in written]
        found = zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False))
        return frozenset(w for w, e in found if len(e.ids) == 1)

    def __missing__(self, part: str) -> int:
        if PLAIN.fullmatch(part) and not any(s in part for s in self.special):
            words = WORDS.findall(part.lower())
            rest = [w for w in words if w not in self.single]
            merge = self.tokenizer.model.tokenize
            n = len(words) - len(rest) + sum(len(merge("".join(map(self.bytes.__getitem__, w.encode())))) for w in rest)
        else:
            n = len(self.tokenizer.encode(part, add_special_tokens=False).ids)
        self[part] = n
        return n

    def count(self, text: str) -> int:
        if len(self) > KEPT_PARTS:
            self.clear()
        return sum(sum(map(self.__getitem__, piece.replace("\n", " ").split(" "))) for piece in pieces(text))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Number of tokens of a whole text, without begin and end tokens; null counts as empty.

    The tokenizer file must lower-case text, drop white space and mark word ends.
    tokenizer_path is opened by the tasks, so it must exist on every executor.
    """

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        counter = _counter(tokenizer_path)
        return pa.array([counter.count(x.as_py() or "") for x in column], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit for each row of docs (doc_id, text)."""
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
