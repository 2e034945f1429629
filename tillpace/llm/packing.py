"""Best-fit packing of documents into sequences of a fixed number of tokens.

How well documents fit together depends only on their lengths, and there are no
more lengths than tokens in a sequence. The plan is therefore made from the count
of each length: best fit in decreasing order, then a local search that exchanges
or moves documents between underfull sequences as long as that raises the sum of
squared fills, until sequences run empty. Spark then numbers the pieces of each
length and gives each the place that the plan has for its number.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.llm.numbering import number_rows
from tillpace.llm.storage import stored
from tillpace.llm.vocabulary import ByteLevelEncoder

PIECES_TYPE = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
Pattern = tuple[int, ...]  # lengths in one sequence, longest first


def best_fit(lengths: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Pack counted lengths, longest first, each into the fullest sequence it fits."""
    by_room: dict[int, Counter[Pattern]] = defaultdict(Counter)
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            room = min((r for r, x in by_room.items() if r >= length and x), default=capacity)
            if by_room[room]:
                pattern, there = next(iter(by_room[room].items()))
            else:
                pattern, there = (), left
            each = min(room // length, left)
            bins = min(there, left // each)
            if pattern:
                by_room[room][pattern] -= bins
                by_room[room] += Counter()
            by_room[room - each * length][pattern + (length,) * each] += bins
            left -= bins * each
    return Counter({p: n for x in by_room.values() for p, n in x.items() if n})


def _offers(pattern: Pattern) -> dict[int, Pattern]:
    """Each sum of one or two documents of a sequence, with their lengths."""
    singles = sorted(set(pattern))
    offers = {y: (y,) for y in singles}
    for i, y in enumerate(singles):
        for z in singles[i:]:
            if y != z or pattern.count(y) > 1:
                offers.setdefault(y + z, (y, z))
    return offers


class _Fillings:
    """Counted fillings; the underfull ones are found by what they can give away, emptiest first."""

    def __init__(self, packed: Counter[Pattern], capacity: int):
        self.capacity, self.packed = capacity, Counter()
        # For each sum of documents: the fillings that hold it by their fill, and a heap of these fills.
        self.givers: list[dict[int, dict[Pattern, None]]] = [{} for _ in range(capacity + 1)]
        self.fills: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.emptiest = np.full(capacity + 1, capacity)
        for pattern, n in packed.items():
            self.add(pattern, n)

    def add(self, pattern: Pattern, n: int) -> None:
        """Count n more sequences (or fewer, below zero) with this filling."""
        before, fill = self.packed[pattern], sum(pattern)
        self.packed[pattern] += n
        if not self.packed[pattern]:
            del self.packed[pattern]
        if fill == self.capacity or bool(before) == bool(before + n):
            return
        for size in _offers(pattern):
            givers, fills = self.givers[size], self.fills[size]
            if before:
                del givers[fill][pattern]
                if not givers[fill]:
                    del givers[fill]
            else:
                if fill not in givers:
                    givers[fill] = {}
                    heappush(fills, fill)
                givers[fill][pattern] = None
            while fills and fills[0] not in givers:
                heappop(fills)
            self.emptiest[size] = fills[0] if fills else self.capacity

    def exchange(self, fuller: Pattern) -> tuple[Pattern, int, int] | None:
        """Who gives to this sequence, how much, and the length given in return (or 0), to fill it most."""
        fill, best = sum(fuller), None
        windows = [(x, self.emptiest[x + 1 : x + 1 + self.capacity - fill]) for x in (0, *sorted(set(fuller)))]
        for x, emptiest in windows:
            # Nothing is gained unless more goes in than comes out.
            gains = np.flatnonzero(emptiest < fill)
            if len(gains) and (best is None or gains[-1] + 1 > best[0]):
                best = int(gains[-1]) + 1, x
        if best:
            gain, x = best
            return next(iter(self.givers[x + gain][int(self.emptiest[x + gain])])), x + gain, x
        for x, emptiest in windows:
            for gain in (np.flatnonzero(emptiest == fill)[::-1] + 1).tolist():
                for giver in self.givers[x + gain][fill]:
                    if giver != fuller or self.packed[fuller] > 1:
                        return giver, x + gain, x
        return None


def _swap(pattern: Pattern, out: Pattern, into: Pattern) -> Pattern:
    return tuple(sorted((Counter(pattern) - Counter(out) + Counter(into)).elements(), reverse=True))


def improve(packed: Counter[Pattern], capacity: int) -> Counter[Pattern]:
    """Exchange and move documents between underfull sequences until no exchange helps.

    Each exchange makes the fuller of two sequences fuller still, so the sum of
    squared fills rises every time and the search ends. It also ends once the
    number of sequences is the least that could hold all tokens.
    """
    fillings = _Fillings(packed, capacity)
    packed = fillings.packed
    least = -(-sum(sum(p) * n for p, n in packed.items()) // capacity)
    sequences, moved = sum(packed.values()), True
    while moved:
        moved = False
        for fuller in sorted((p for p in packed if sum(p) < capacity), key=lambda p: (sum(p), p), reverse=True):
            while sequences > least and fuller in packed and (found := fillings.exchange(fuller)):
                giver, size, x = found
                out, into = (x,) if x else (), _offers(giver)[size]
                times = packed[giver] // 2 if fuller == giver else min(packed[giver], packed[fuller])
                for before, after in ((fuller, _swap(fuller, out, into)), (giver, _swap(giver, into, out))):
                    fillings.add(before, -times)
                    if after:
                        fillings.add(after, times)
                    else:
                        sequences -= times
                moved = True
    return packed


@lru_cache(maxsize=2)
def _encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)


def token_pieces(text: Column | str, tokenizer_path: str, capacity: int, end_id: int) -> Column:
    """The pieces of a text's token ids followed by ``end_id``: number, start, length, CRC-32 of the ids.

    Only a text of more than ``capacity`` tokens is cut; its first piece takes the
    remainder and all others are full. Null counts as empty.
    """

    @F.arrow_udf(PIECES_TYPE)
    def cut(column: pa.Array) -> pa.Array:
        encoder, end = _encoder(tokenizer_path), end_id.to_bytes(4, "little")
        offsets, rows = [0], []
        for x in column:
            ids = encoder.ids(x.as_py() or "") + end
            n = len(ids) // 4
            starts = [0, *range(n % capacity or capacity, n, capacity)]
            for k, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                rows.append((k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            offsets.append(len(rows))
        piece, *others = np.array(rows, np.int64).reshape(-1, 4).T
        values = pa.StructArray.from_arrays(
            [pa.array(piece.astype(np.int32)), *(pa.array(np.ascontiguousarray(v)) for v in others)], ["piece", "start", "length", "ids_crc32"]
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return cut(text)


def _slots(packed: Counter[Pattern]) -> dict[str, np.ndarray]:
    """For each length and each run of numbers: where the run begins, its sequences and its offset in them."""
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for pattern, n in sorted(packed.items()):
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    rows.sort()
    return dict(zip(("length", "number", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 4).T))


def pack_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the search finds.

    docs: doc_id, text. Returns a row per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset, the piece's place in its sequence. Repeated
    rows are packed each for itself.
    """
    pieces = stored(
        docs.select("doc_id", F.inline(token_pieces("text", tokenizer_path, capacity, end_id))).withColumn("row", F.monotonically_increasing_id()),
        "pieces",
    )
    counts = pieces.groupBy("length").agg(F.count("*").alias("n"))
    lengths = {r["length"]: r["n"] for r in counts.collect()}
    slots = _slots(improve(best_fit(lengths, capacity), capacity))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        key = length.to_numpy() << 44 | number.to_numpy()
        k = np.searchsorted(slots["length"] << 44 | slots["number"], key, "right") - 1
        sequence = slots["sequence"][k] + number.to_numpy() - slots["number"][k]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(slots["offset"][k])], ["sequence_id", "offset"])

    return number_rows(pieces, "length").withColumn("place", place("length", "number")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"
    )
