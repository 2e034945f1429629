"""An interpolated modified Kneser-Ney bigram model for perplexity.

Tasks count pairs of word hashes in runs of text and sort them; Spark shuffles these
compact runs by hash range and merges them. A second, smaller shuffle brings together
what the pairs say about each word. Both results are stored as sorted hash arrays,
which scoring workers map into memory. Every pair of the corpus is kept, so the model
grows with its input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.llm.mapped import MappedTable, part_of, write_part
from tillpace.llm.text import LOWER, blocks, mix, span_hashes, utf8, word_spans
from tillpace.session import run_dir

BEGIN, END = (mix(np.array([k], np.uint64))[0] for k in (1, 2))
# Bytes of text whose pairs are summed before they are shuffled, and bytes for each part of the model.
RUN_BYTES = 12 << 20
PART_BYTES = 24 << 20
PAIR = np.dtype([("key", "<u8"), ("count", "<u4")])
# Of a word: how often it occurs; after how many different words; before how many words in all, and before how many once, twice and more often.
WORD_FIELDS = ("count", "kinds_before", "followers", "once", "twice", "more")
WORD = np.dtype([("key", "<u8"), *((name, "<u8") for name in WORD_FIELDS)])
RUNS = "part int, data binary"


def _tokens(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with BEGIN before and END behind each text; where each text begins."""
    starts, ends, first = word_spans(data, at)
    place = np.arange(len(at)) * 2 + first
    out = np.full(place[-1], END, np.uint64)
    out[place[:-1]] = BEGIN
    words = span_hashes(data, starts, ends)
    out[np.arange(len(words)) + 1 + 2 * np.repeat(np.arange(len(at) - 1), np.diff(first))] = words
    return out, place


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _merge(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sorted distinct keys, the place of one example of each, and the sums of the values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    sums = [np.add.reduceat(v[order].astype(np.uint64), edges) if len(edges) else v.astype(np.uint64) for v in values]
    return keys[edges], order[edges], sums


def _batch(parts: list[int], blobs: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(blobs, pa.binary())], ["part", "data"])


def _pack(*columns: np.ndarray) -> bytes:
    """Columns one after another, with their length before them, each in as few bytes as its largest number needs."""
    small = [c.astype(np.min_scalar_type(int(c.max(initial=0)))) for c in columns]
    head = np.array([len(columns[0]), *(c.itemsize for c in small)], "<i8")
    return np.int64(len(head)).tobytes() + head.tobytes() + b"".join(c.tobytes() for c in small)


def _unpack(blob: bytes) -> list[np.ndarray]:
    n, at, out = int(np.frombuffer(blob, "<i8", 1)[0]), 8, []
    length, *sizes = np.frombuffer(blob, "<i8", n, at).tolist()
    at += 8 * n
    for size in sizes:
        out.append(np.frombuffer(blob, f"<u{size}", length, at).astype(np.uint64))
        at += length * size
    return out


@dataclass
class BigramModel:
    """A fitted model; only the names of its files and a few totals travel to tasks."""

    pairs: MappedTable
    words: MappedTable
    tokens: int
    vocabulary: int
    pair_kinds: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen_mass: float

    def scores(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each text: tokens, known tokens, log10 probability under counts alone and under the model."""
        tokens, place = _tokens(data, at)
        word = self.words.find(tokens)
        right = np.ones(len(tokens), bool)
        right[place[:-1]] = False
        right = np.flatnonzero(right)
        after, before = word[right], word[right - 1]
        count = after["count"].astype(float)
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1)))
        kinds = after["kinds_before"].astype(np.int64)
        single = (kinds - self.word_discounts[np.minimum(kinds, 3)]) / max(self.pair_kinds, 1) + self.unseen_mass / (self.vocabulary + 1)
        pair = self.pairs.find(_pair_key(tokens[right - 1], tokens[right]))["count"].astype(np.int64)
        followers = before["followers"].astype(float)
        spared = sum(self.pair_discounts[k] * before[name].astype(float) for k, name in ((1, "once"), (2, "twice"), (3, "more")))
        seen = followers > 0
        model = np.where(seen, (pair - self.pair_discounts[np.minimum(pair, 3)] + spared * single) / np.maximum(followers, 1), single)
        text = np.repeat(np.arange(len(at) - 1), np.diff(place) - 1)
        total = lambda v: np.bincount(text, v, len(at) - 1)
        return np.column_stack([np.diff(place) - 1, total(count > 0), total(base), total(np.log10(model))])


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from how many have 1, 2, 3 and 4.

    With too few data for the formula, each discount is half a count.
    """
    n1, n2, n3, n4 = counts_of_counts
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *(min(max(d, 0.1), k - 0.05) for k, d in enumerate(found, 1))])


def fit(docs: DataFrame) -> BigramModel:
    """Count a model from the whole texts of docs (column text); null counts as empty."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    folder = run_dir(docs.sparkSession, "bigrams")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, room = [], RUN_BYTES

        def flush() -> pa.RecordBatch:
            left, right, n = (np.concatenate(x) for x in zip(*held))
            _, one, (n,) = _merge(_pair_key(left, right), n)
            left, right = left[one], right[one]
            part = part_of(_pair_key(left, right), parts)
            order = np.lexsort((left, part))  # equal neighbours make the shuffled blocks smaller
            left, right, n, part = left[order], right[order], n[order], part[order]
            edges = np.searchsorted(part, np.arange(parts + 1))
            some = np.flatnonzero(np.diff(edges))
            cut = [slice(edges[k], edges[k + 1]) for k in some]
            return _batch(some.tolist(), [_pack(left[c], right[c], n[c]) for c in cut])

        for batch in batches:
            data, at = utf8(batch.column(0))
            for i, j in blocks(at):
                tokens, place = _tokens(LOWER[data[at[i] : at[j]]], at[i : j + 1] - at[i])
                inner = np.ones(len(tokens), bool)
                inner[place[:-1]] = False
                right = np.flatnonzero(inner)
                left, right = tokens[right - 1], tokens[right]
                _, one, (n,) = _merge(_pair_key(left, right), np.ones(len(left), np.uint64))
                held.append((left[one], right[one], n))
                room -= int(at[j] - at[i]) + 1
                if room <= 0:
                    yield flush()
                    held, room = [], RUN_BYTES
        if held:
            yield flush()

    def merge_pairs(group: pa.Table) -> pa.Table:
        left, right, n = (np.concatenate(x) for x in zip(*map(_unpack, group["data"].to_pylist())))
        keys, one, (n,) = _merge(_pair_key(left, right), n)
        left, right = left[one], right[one]
        rows = np.empty(len(keys), PAIR)
        rows["key"], rows["count"] = keys, np.minimum(n, 0xFFFFFFFF)
        name = write_part(f"{folder}/pairs", rows)
        few = [int((n == k).sum()) for k in (1, 2, 3, 4)]
        # What the pairs say about their right words and about their left ones, each summed by itself first.
        after, _, seen = _merge(right, n, np.ones(len(n), np.uint8))
        before, _, followed = _merge(left, n, n == 1, n == 2, n > 2)
        seen = [np.append(v, np.zeros(len(before), np.uint64)) for v in seen]
        followed = [np.append(np.zeros(len(after), np.uint64), v) for v in followed]
        words, _, sums = _merge(np.append(after, before), *seen, *followed)
        part = part_of(words, parts)
        edges = np.searchsorted(part, np.arange(parts + 1))
        some = [k for k in range(parts) if edges[k] < edges[k + 1]]
        blobs = [_pack(*(c[edges[k] : edges[k + 1]] for c in (words, *sums))) for k in some]
        rows = len(some) + 1  # the first tells about the part itself
        return pa.table({
            "word_part": pa.array([-1, *some], pa.int32()), "data": pa.array([b"", *blobs], pa.binary()),
            "part": pa.array([group["part"][0].as_py()] * rows, pa.int32()), "name": [name] * rows, "few": [few] * rows,
            "kinds": pa.array([len(n)] * rows, pa.int64()),
        })

    def merge_words(group: pa.Table) -> pa.Table:
        words, *values = (np.concatenate(x) for x in zip(*map(_unpack, group["data"].to_pylist())))
        keys, _, sums = _merge(words, *values)
        rows = np.empty(len(keys), WORD)
        rows["key"] = keys
        for field, v in zip(WORD_FIELDS, sums):
            rows[field] = v
        kinds = rows["kinds_before"]
        few = [int((kinds == k).sum()) for k in (1, 2, 3, 4)] + [int((kinds > 2).sum())]
        return pa.table({
            "part": pa.array([group["word_part"][0].as_py()], pa.int32()), "name": [write_part(f"{folder}/words", rows)], "few": [few],
            "tokens": pa.array([int(rows["count"].sum())], pa.int64()), "vocabulary": pa.array([int((rows["count"] > 0).sum())], pa.int64()),
        })

    runs = docs.select(F.col("text").cast("string")).mapInArrow(count, RUNS)
    merged = runs.groupBy("part").applyInArrow(merge_pairs, "word_part int, data binary, part int, name string, few array<long>, kinds long")
    # Stored once, so that the files named here are the files that exist.
    path = f"{folder}/statistics"
    merged.write.parquet(path)
    merged = docs.sparkSession.read.schema(merged.schema).parquet(path)
    pair_parts = merged.where("word_part = -1").select("part", "name", "few", "kinds").collect()
    word_parts = merged.where("word_part >= 0").select("word_part", "data").groupBy("word_part").applyInArrow(
        merge_words, "part int, name string, few array<long>, tokens long, vocabulary long"
    ).collect()
    pair_kinds = sum(r.kinds for r in pair_parts)
    add = lambda rows, n: [sum(r.few[k] for r in rows) for k in range(n)]
    few = add(word_parts, 5)
    by_word = discounts(few[:4])
    table = lambda kind, rows, dtype: MappedTable(f"{folder}/{kind}", {r.part: r.name for r in rows}, parts, dtype)
    return BigramModel(
        table("pairs", pair_parts, PAIR), table("words", word_parts, WORD), sum(r.tokens for r in word_parts), sum(r.vocabulary for r in word_parts),
        pair_kinds, discounts(add(pair_parts, 4)), by_word,
        (by_word[1] * few[0] + by_word[2] * few[1] + by_word[3] * few[4]) / pair_kinds if pair_kinds else 1.0,
    )


def text_scores(model: BigramModel, text: Column | str) -> Column:
    """n_tokens, n_known, base_score and score of a whole text; null counts as empty, which is one end token."""

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def score(column: pa.Array) -> pa.Array:
        data, at = utf8(column)
        data = LOWER[data]
        found = np.concatenate([np.zeros((0, 4)), *(model.scores(data[at[i] : at[j]], at[i : j + 1] - at[i]) for i, j in blocks(at))])
        columns = [pa.array(found[:, k].astype(kind)) for k, kind in enumerate((np.int64, np.int64, float, float))]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "base_score", "score"])

    return score(text)
