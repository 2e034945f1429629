"""Language of texts, by filters that know for every n-gram in which languages it is common.

Each language owns one bit of a mask and one Bloom filter of its common n-grams. The
filters lie across each other: one array of masks, where bit l of a slot belongs to
language l. The AND of an n-gram's few slots is the set of all languages that hold it.
A text goes to the language that holds most of its n-grams, after the hits that a
filter gives by chance are taken off.

An n-gram is common in a language if it makes up at least ``MIN_SHARE`` of the
language's n-grams. This bounds the filters, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.llm.storage import stored
from tillpace.llm.text import blocks, mix, utf8

# Bytes of an n-gram, and the least share of a language's n-grams that makes one common.
WIDTH = 4
MIN_SHARE = 2e-5
# Slots of an n-gram, and slots of the array for each common n-gram of the richest language.
PROBES = 4
ROOM = 16
# Distinct n-grams that a task counts before it hands them on.
HELD = 1 << 21
# Bytes of text looked up at once, so that their n-grams stay in the processor's cache.
BLOCK = 1 << 16

LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def ngrams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of some texts, and where those of each text begin (with the total last).

    Whatever lies between letters counts as one blank, also before and after a text.
    """
    sizes = np.diff(at)
    # A zero byte before each text; it also ends the text before it.
    padded = np.zeros(len(data) + len(sizes) + 1, np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(1, len(sizes) + 1), sizes)] = np.where(LETTERS[data], data, 0)
    edge = at + np.arange(len(at))
    keep = padded != 0
    keep[1:] |= padded[:-1] != 0
    last = edge[1:][sizes > 0] - 1
    keep[last] = padded[last] != 0
    keep[edge] = True
    text = padded[keep].astype(np.uint32)
    begin = (np.cumsum(keep) - 1)[edge]
    grams = np.zeros(max(len(text) - WIDTH + 1, 0), np.uint32)
    for k in range(WIDTH):
        grams = (grams << np.uint32(8)) | text[k : k + len(grams)]
    # Those that reach into the next text go.
    own = np.diff(begin) - WIDTH + 2
    own = np.maximum(own, 0)
    first = np.append(0, np.cumsum(own))
    return grams[np.arange(first[-1]) + np.repeat(begin[:-1] - first[:-1], own)], first


def slots(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The slots of n-grams in an array of ``size``, a power of two of at most 2**32."""
    h = mix(grams.astype(np.uint64) + np.uint64(1))
    step = (h >> np.uint64(32)) | np.uint64(1)
    for _ in range(PROBES):
        yield (h & np.uint64(size - 1)).astype(np.int64)
        h = h + step


@dataclass
class LanguageFilters:
    """Languages, most documents first, and one array of masks for each 64 of them."""

    languages: list[str]
    masks: np.ndarray

    def chance(self) -> np.ndarray:
        """How often each language's filter holds an n-gram that was never put in."""
        filled = [(self.masks[k >> 6] >> np.uint64(k & 63) & np.uint64(1)).mean() for k in range(len(self.languages))]
        return np.array(filled) ** PROBES

    def counts(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the n-grams that each language holds, and all n-grams."""
        grams, first = ngrams(data, at)
        places = list(slots(grams, self.masks.shape[1]))
        found = np.zeros((len(at) - 1, len(self.languages)), np.int64)
        total = np.zeros(len(grams) + 1, np.int64)
        for word, masks in enumerate(self.masks):
            held = masks[places[0]]
            for place in places[1:]:
                held &= masks[place]
            for k in range(64 * word, min(64 * word + 64, len(self.languages))):
                np.cumsum(held >> np.uint64(k & 63) & np.uint64(1), out=total[1:])
                found[:, k] = np.diff(total[first])
        return found, np.diff(first)


def fit(docs: DataFrame, min_share: float = MIN_SHARE) -> LanguageFilters:
    """Learn the common n-grams of each language from all rows that have a ``lang`` and a ``text``.

    Counting runs in Spark over whole texts; the driver gets only the finished masks, at
    most ``2 * ROOM / min_share`` of them for each 64 languages. ``lang`` should hold
    language codes: each value costs a pass over the n-grams of every text.
    """
    spark = docs.sparkSession
    docs = docs.where("lang is not null and text is not null").select("lang", "text")
    languages = [r.lang for r in docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    number = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            owners = np.array([number[name] for name in batch["lang"].to_pylist()], np.int64)
            data, at = utf8(pc.utf8_lower(batch["text"]))
            for i, j in blocks(at):
                grams, first = ngrams(data[at[i] : at[j]], at[i : j + 1] - at[i])
                new, n = np.unique(np.repeat(owners[i:j], np.diff(first)) << 32 | grams, return_counts=True)
                keys, back = np.unique(np.append(keys, new), return_inverse=True)
                seen = np.bincount(back, np.append(seen, n), len(keys)).astype(np.int64)
                if len(keys) > HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seen)], ["key", "n"])
                    keys, seen = keys[:0], seen[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seen)], ["key", "n"])

    counted = stored(docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "language-ngrams")
    counted = counted.withColumn("language", F.shiftright("key", 32))
    totals = counted.groupBy("language").agg(F.sum("n").alias("total"))
    common = counted.join(F.broadcast(totals), "language").where(F.col("n") >= min_share * F.col("total")).select("key", "language")
    most = common.groupBy("language").count().agg(F.max("count")).first()[0] or 1
    size = 1 << (ROOM * most - 1).bit_length()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            owner = keys >> 32
            bits = (np.uint64(1) << (owner & 63).astype(np.uint64)).view(np.int64)
            for place in slots(keys & 0xFFFFFFFF, size):
                yield pa.RecordBatch.from_arrays([pa.array(owner >> 6), pa.array(place), pa.array(bits)], ["word", "slot", "mask"])

    filled = common.mapInArrow(fill, "word long, slot long, mask long").groupBy("word", "slot").agg(F.bit_or("mask").alias("mask"))
    masks = np.zeros((max(-(-len(languages) // 64), 1), size), np.uint64)
    rows = filled.toArrow()
    masks[rows["word"].to_numpy(), rows["slot"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
    return LanguageFilters(languages, masks)


def language(filters: LanguageFilters, text: Column | str) -> Column:
    """Struct of ``lang``, the language of a text, and ``score``, the share of its n-grams common there.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if
    no language was learned. Of languages that hold equally many n-grams, the one with
    more documents wins; so does it for a text too short for an n-gram.
    """
    chance = filters.chance()

    @F.arrow_udf("lang string, score double")
    def decide(column: pa.Array) -> pa.Array:
        data, at = utf8(pc.utf8_lower(column))
        names, scores = np.full(len(column), "und", object), np.zeros(len(column))
        known = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        for i, j in blocks(at, BLOCK) if filters.languages else ():
            found, total = filters.counts(data[at[i] : at[j]], at[i : j + 1] - at[i])
            held = (found - total[:, None] * chance) / (1 - chance)
            best = held.argmax(1)
            names[i:j] = np.array(filters.languages, object)[best]
            scores[i:j] = np.clip(held[np.arange(j - i), best] / np.maximum(total, 1), 0, 1)
        names[~known], scores[~known] = "und", 0
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return decide(text)
