"""Near-duplicates by SimHash fingerprints, searched with pivot distance tables.

Two fingerprints that differ in at most three bits agree fully in at least three
of six segments. Spark therefore deals each distinct fingerprint to one bucket for
every choice of three segments. Within a bucket, the Hamming distances of all
fingerprints to a set of reference fingerprints (the pivots) are computed once. By
the triangle inequality, two fingerprints can only be close if none of these
distances differs by more than the limit; the few pairs left are compared exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.llm.components import connected_components
from tillpace.llm.storage import stored
from tillpace.llm.text import LOWER, blocks, mix, utf8, word_spans

HASH_SEED = 42
PIVOTS = mix(np.arange(1, 33, dtype=np.uint64))
ALL_BITS = (1 << 64) - 1
# Fingerprints of a bucket that one task searches without dealing them again.
BUCKET_CODES = 10_000


def _fingerprints(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    starts, ends, first = word_spans(data, at)
    out = np.zeros(len(at) - 1, np.uint64)
    if not len(starts):
        return out
    # The words once more, each with one blank behind it, so that every shingle is one slice.
    sizes = ends - starts + 1
    begin = np.cumsum(sizes) - sizes
    spaced = np.append(data, np.uint8(0))[np.arange(sizes.sum()) + np.repeat(starts - begin, sizes)]
    spaced[begin + sizes - 1] = 0x20
    n_words = np.diff(first)
    count = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    owner = np.repeat(np.arange(len(count)), count)
    left = first[owner] + np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
    right = np.minimum(left + width, first[owner + 1]) - 1
    text, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(text[a:b], HASH_SEED) for a, b in zip(begin[left].tolist(), (begin + sizes - 1)[right].tolist())], "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    some = np.flatnonzero(count)
    edges = np.append((np.cumsum(count) - count)[some], len(owner))
    for text_no, a, b in zip(some, edges[:-1], edges[1:]):
        high = 2 * bits[a:b].sum(0, dtype=np.int64) > b - a
        out[text_no] = np.packbits(high, bitorder="little").view("<u8")[0]
    return out


def simhash(text: Column | str, width: int = 3) -> Column:
    """64-bit SimHash of a text as a long.

    ASCII letters are lower-cased; words are runs without white space. Every shingle
    of ``width`` words counts as often as it occurs; a shorter text is one shingle. A
    bit is set if it is set in more than half of the shingles' hashes. Null and
    empty texts give 0.
    """

    @F.arrow_udf("long")
    def fingerprint(column: pa.Array) -> pa.Array:
        data, at = utf8(column)
        data = LOWER[data]
        found = [_fingerprints(data[at[i] : at[j]], at[i : j + 1] - at[i], width) for i, j in blocks(at)]
        return pa.array(np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64))

    return fingerprint(text)


def close_codes(codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all codes within ``max_bits`` of each other, at most one fewer than codes."""
    table = np.bitwise_count(codes[:, None] ^ PIVOTS).astype(np.int16)
    order = np.argsort(table[:, 0], kind="stable")
    codes, table = codes[order], table[order]
    root = np.arange(len(codes))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    ends = np.searchsorted(table[:, 0], table[:, 0] + max_bits, "right")
    for i in range(len(codes)):
        near = np.arange(i + 1, ends[i])
        for pivot in range(1, len(PIVOTS), 8):
            if len(near) < 32:
                break
            near = near[(np.abs(table[near, pivot : pivot + 8] - table[i, pivot : pivot + 8]) <= max_bits).all(1)]
        near = near[(np.abs(table[near] - table[i]) <= max_bits).all(1)]
        for j in near[np.bitwise_count(codes[near] ^ codes[i]) <= max_bits]:
            a, b = top(i), top(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(codes[i]), int(codes[j])))
    return links


def _segment_masks(free: int, max_bits: int) -> list[int]:
    """Masks for the bits in ``free``: every choice of enough segments that ``max_bits`` changes miss one choice."""
    places = [bit for bit in range(64) if free >> bit & 1]
    n = 2 * max(max_bits, 1)
    edges = [round(len(places) * k / n) for k in range(n + 1)]
    segments = [sum(1 << bit for bit in places[a:b]) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(segments, n - max_bits)]


def _longs(masks: list[int]) -> Column:
    return F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])


def fingerprint_links(codes: DataFrame, max_bits: int = 3, most: int = BUCKET_CODES) -> DataFrame:
    """Links a, b between distinct fingerprints that differ in at most ``max_bits`` bits.

    codes: one column ``code`` without repeats. Not every close pair is returned, but
    whatever close pairs connect, the links connect too. A bucket of more than ``most``
    fingerprints is dealt once more by the same rule over the bits that its mask leaves
    out. With three bits its members then agree in 48, so none exceeds 65,536.
    """
    masks = _segment_masks(ALL_BITS, max_bits)
    finer = F.array(*[_longs([m | more for more in _segment_masks(ALL_BITS & ~m, max_bits)]) for m in masks])

    def dealt(choices: Column) -> Column:
        return F.posexplode(F.transform(choices, lambda m: m.bitwiseAND(F.col("code"))))

    cells = codes.select("code", dealt(_longs(masks)).alias("mask", "part"))
    full = stored(cells.groupBy("mask", "part").count().where(F.col("count") > most).select("mask", "part"), "full-buckets")
    whole = cells.join(full, ["mask", "part"], "left_anti").select("code", "mask", F.lit(-1).alias("choice"), "part")
    split = cells.join(full, ["mask", "part"], "left_semi").select("code", "mask", dealt(F.get(finer, "mask")).alias("choice", "part"))
    buckets = (
        whole.unionByName(split)
        .groupBy("mask", "choice", "part")
        .agg(F.collect_list("code").alias("codes"))
        .where(F.size("codes") > 1)
    )

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def search(lists: pa.Array) -> pa.Array:
        found = [close_codes(np.array(x, np.int64).view(np.uint64), max_bits) for x in lists.to_pylist()]
        pairs = np.array([p for x in found for p in x], np.uint64).reshape(-1, 2).view(np.int64)
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        fields = pa.StructArray.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(offsets), fields)

    return buckets.select(F.inline(search("codes")))


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    docs: doc_id, text. Returns a row for each input row: doc_id, row_key (a hash of
    doc_id and text), code, component_id (the smallest doc_id of the group, null if it
    has none) and keeper_key (the row_key of the one document to keep of the group).
    Equal fingerprints are merged before the search, so copies cost nothing there.
    """
    marked = stored(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), simhash("text", width).alias("code")), "codes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_key"))
    classes = stored(marked.groupBy("code").agg(first.alias("first")), "code-classes")
    roots = connected_components(fingerprint_links(classes.select("code"), max_bits)).withColumnRenamed("node", "code")
    rooted = classes.join(roots, "code", "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.select("code", "root").join(groups, "root").select(
        "code", F.col("first.doc_id").alias("component_id"), F.col("first.row_key").alias("keeper_key")
    )
    return marked.join(named, "code").select("doc_id", "row_key", "code", "component_id", "keeper_key")


def drop_near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, with the columns of ``docs``.

    The one with the smallest doc_id stays; of rows that repeat it, one stays.
    """
    # A key alone could belong to two texts of a very large table, so the doc_id must agree as well.
    keepers = near_duplicates(docs, width, max_bits).select(F.col("component_id").alias("__id"), F.col("keeper_key").alias("__key")).distinct()
    keyed = docs.withColumns({"__key": F.xxhash64("doc_id", "text"), "__own": F.col("doc_id")})
    kept = keyed.join(keepers, (keyed["__key"] == keepers["__key"]) & keyed["__own"].eqNullSafe(keepers["__id"]), "left_semi")
    return kept.dropDuplicates(["__key", "__own"]).select(*docs.columns)
