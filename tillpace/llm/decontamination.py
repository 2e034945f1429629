"""Benchmark decontamination by spaced seeds.

A seed is the hash of the words that a fixed mask reads; the words between them are
ignored and may differ. Seeds of all places of the documents are looked up among those
of the benchmark. Around each hit the two texts are compared word by word along the
same alignment. The masks are chosen so that a copy with up to a fifth of its words
changed always keeps one seed whole, wherever the changes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.llm.storage import stored
from tillpace.llm.text import LOWER, PUNCTUATION, blocks, mix, span_hashes, utf8, within, word_spans

# A copy shares this many words with an item, or this share of a shorter item's words.
MIN_WORDS = 20
MIN_SHARE = 0.8
# Shorter items are phrases that anyone may write. They are only found whole, and are no evidence of a leak.
EVIDENCE_WORDS = 8
# Masks for items of at least so many words: 1 reads a word, 0 ignores it.
MASKS = {
    8: ("101101", "1100011"),
    12: ("111101", "11001101"),
    25: ("1011111", "1001100111"),
}
# Pairs of runs, or words of alignments, handled at once.
PAIRS = 1 << 20
# Allowance for rounding when shares of words are compared.
ROUNDING = 1e-6
# Bytes of benchmark text whose index is sent to tasks at a time.
INDEX_BYTES = 16 << 20
OVERLAP_TYPE = "array<struct<item_id:long,start_word:long,n_words:long,n_equal:long,is_evidence:boolean>>"


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, at, PUNCTUATION)
    return span_hashes(data, starts, ends), first


def _seeds(words: np.ndarray, places: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the words that the mask reads, in their order, when it is laid at each of these places."""
    total = np.zeros(len(places), np.uint64)
    for k, read in enumerate(mask):
        if read == "1":
            total = mix(total + words[places + k])
    return total


def _slices(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to about PAIRS."""
    ends = np.cumsum(sizes)
    edges = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, PAIRS)), len(sizes)))
    return (slice(a, b) for a, b in zip(edges[:-1], edges[1:]))


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    return np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


@dataclass
class SeedIndex:
    """Seeds of benchmark texts by mask, sorted, each with the word where its mask was laid."""

    item_ids: list[int | None]
    texts: list[str | None]
    seeds: list[tuple[str, np.ndarray, np.ndarray]] = field(default_factory=list)

    def __post_init__(self) -> None:
        data, at = utf8(pa.array(self.texts, pa.string()))
        self.words, self.first = _words(LOWER[data], at)
        self.sizes = np.diff(self.first)
        self.needed = np.where(self.sizes < EVIDENCE_WORDS, self.sizes, np.minimum(MIN_WORDS, self.sizes * MIN_SHARE)) - ROUNDING
        self.present = np.zeros(1 << 24, bool)
        for least, most in zip(MASKS, [*list(MASKS)[1:], np.inf]):
            for mask in MASKS[least]:
                self._add(mask, (self.sizes >= least) & (self.sizes < most))
        for size in range(1, EVIDENCE_WORDS):
            self._add("1" * size, self.sizes == size)

    def _add(self, mask: str, chosen: np.ndarray) -> None:
        places = within(self.first, len(mask))
        places = places[chosen[np.searchsorted(self.first, places, "right") - 1]]
        if len(places):
            seeds = _seeds(self.words, places, mask)
            order = np.argsort(seeds, kind="stable")
            self.seeds.append((mask, seeds[order], places[order]))
            self.present[seeds >> np.uint64(40)] = True

    def alignments(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (text, item, shift) with a seed in common and enough equal words in all."""
        found = [np.zeros((0, 3), np.int64)]
        for mask, seeds, at in self.seeds:
            places = within(first, len(mask))
            mine = _seeds(words, places, mask)
            maybe = np.flatnonzero(self.present[mine >> np.uint64(40)])
            low, high = np.searchsorted(seeds, mine[maybe], "left"), np.searchsorted(seeds, mine[maybe], "right")
            for some in _slices(high - low):
                n = (high - low)[some]
                here, there = np.repeat(places[maybe[some]], n), at[_ranges(low[some], n)]
                text = np.searchsorted(first, here, "right") - 1
                item = np.searchsorted(self.first, there, "right") - 1
                found.append(self.promising(words, first, np.unique(np.column_stack([text, item, here - there]), axis=0)))
        return np.unique(np.concatenate(found), axis=0)

    def promising(self, words: np.ndarray, first: np.ndarray, aligned: np.ndarray) -> np.ndarray:
        """The alignments on which as many words are equal as their item needs."""
        text, item, shift = aligned.T
        low = np.maximum(self.first[item], first[text] - shift)
        sizes = np.minimum(self.first[item + 1], first[text + 1] - shift) - low
        equal = np.zeros(len(aligned), np.int64)
        for some in _slices(sizes):
            places, n = _ranges(low[some], sizes[some]), sizes[some]
            same = self.words[places] == words[places + np.repeat(shift[some], n)]
            equal[some] = np.add.reduceat(same, np.cumsum(n) - n, dtype=np.int64)
        return aligned[equal >= self.needed[item]]

    def overlap(self, words: np.ndarray, first: np.ndarray, text: int, item: int, shift: int) -> tuple[int, int, int] | None:
        """The stretch with most equal words on one alignment: first word in the text, length, equal words."""
        low = max(self.first[item], first[text] - shift)
        high = min(self.first[item + 1], first[text + 1] - shift)
        same = self.words[low:high] == words[low + shift : high + shift]
        equal = np.concatenate([[0], np.cumsum(same)])
        # A stretch has enough equal words for its length if this is no lower at its end than at its begin.
        level = equal - MIN_SHARE * np.arange(len(equal))
        lowest = np.minimum.accumulate(level)
        begins = np.searchsorted(-lowest, -(level + ROUNDING), "left")  # the longest such stretch before each end
        found = equal - equal[begins]
        end = int(np.argmax(found))
        if found[end] < self.needed[item]:
            return None
        inner = int(begins[end]) + np.flatnonzero(same[begins[end] : end])
        begin, end = int(inner[0]), int(inner[-1]) + 1
        return int(low + shift - first[text]) + begin, end - begin, len(inner)

    def search(self, data: np.ndarray, at: np.ndarray) -> list[list[tuple[int, int, int, int, bool]]]:
        words, first = _words(data, at)
        best: list[dict] = [{} for _ in range(len(at) - 1)]
        for text, item, shift in self.alignments(words, first).tolist():
            hit = self.overlap(words, first, text, item, shift)
            if hit and hit[2] > best[text].get(item, (0, 0, 0))[2]:
                best[text][item] = hit
        return [[(self.item_ids[item], *hit, bool(self.sizes[item] >= EVIDENCE_WORDS)) for item, hit in sorted(x.items())] for x in best]


def seed_indexes(benchmark: DataFrame):
    """Indexes that together hold the whole benchmark, each of about INDEX_BYTES of text.

    benchmark: item_id, text. They are made one after another, as each is asked for.
    """
    rows = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // INDEX_BYTES) or 1
    for part in range(n):
        some = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == part).orderBy("item_id", "text").collect()
        yield SeedIndex([r.item_id for r in some], [r.text for r in some])


def benchmark_overlaps(index: SeedIndex, text: Column | str) -> Column:
    """The benchmark items that a text repeats: item, first word, words spanned, equal words.

    ASCII case and punctuation don't count. An item is reported if at least
    ``MIN_WORDS`` words match, or ``MIN_SHARE`` of a shorter item, and at least
    ``MIN_SHARE`` of the stretch. An item under ``EVIDENCE_WORDS`` words must match
    whole, and then is_evidence is false. Null and empty texts give an empty list.
    """

    @F.arrow_udf(OVERLAP_TYPE)
    def search(column: pa.Array) -> pa.Array:
        data, at = utf8(column)
        data = LOWER[data]
        found = [hits for i, j in blocks(at) for hits in index.search(data[at[i] : at[j]], at[i : j + 1] - at[i])]
        names = ("item_id", "start_word", "n_words", "n_equal", "is_evidence")
        kind = pa.list_(pa.struct([(name, pa.bool_() if name == "is_evidence" else pa.int64()) for name in names]))
        return pa.array([[dict(zip(names, hit)) for hit in hits] for hits in found], kind)

    return search(text)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All overlaps of documents with benchmark items: doc_id, item_id, start_word, n_words, n_equal, is_evidence."""
    parts = [docs.select("doc_id", F.inline(benchmark_overlaps(index, "text"))) for index in seed_indexes(benchmark)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item long enough to be evidence, with their columns."""
    kept = None
    for index in seed_indexes(benchmark):
        # One index at a time is in a task's memory: what one lets pass is stored before the next.
        kept = (docs if kept is None else stored(kept, "decontaminated")).where(~F.exists(benchmark_overlaps(index, "text"), lambda hit: hit.is_evidence))
    return kept
