"""Shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text. A sample in which a record's chance
grows with its size gives the boundaries of many small ranges; ranges that turn out
overfull are sampled again and subdivided. Neighbouring ranges then fill the shards
one after another. A boundary that would cut a group of equal texts moves to its
nearer end, unless the group is too large for shards of nearly equal size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.llm.numbering import number_rows
from tillpace.llm.storage import stored

# The lowest bits of a record's place part the members of a group of equal texts.
GROUP_BITS = 24
# Groups of equal texts up to this share of a shard are never cut.
WHOLE_GROUP = 0.05


def range_of(place: Column | str, splitters: np.ndarray) -> Column:
    """Number of splitters at or below a place."""

    @F.arrow_udf("int")
    def search(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, places.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    return search(place)


def _sample(rows: DataFrame, step: float) -> np.ndarray:
    """Places drawn with a chance of size / step each, or repeatedly if larger; about total / step of them."""
    luck = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(1 << 20)) / float(1 << 20)
    drawn = rows.withColumn("draws", F.floor(F.col("size") / step + luck)).where("draws > 0").select("place", "draws").toPandas()
    return np.sort(np.repeat(drawn["place"].to_numpy(np.int64), drawn["draws"].to_numpy(np.int64)))


def splitters(rows: DataFrame, n_ranges: int, oversample: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries of ranges of places, and the exact size of each range.

    Draws about n_ranges * oversample places. Ranges of twice the intended size are
    subdivided by a sample of their own, unless they hold a single place.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    target = max(total / n_ranges, 1)
    found, fixed = np.unique(_sample(rows, target / oversample)[oversample - 1 :: oversample]), set()
    while True:
        sizes = np.zeros(len(found) + 1, np.int64)
        for r in rows.groupBy(range_of("place", found).alias("range")).agg(F.sum("size").alias("size")).collect():
            sizes[r["range"]] = r["size"]
        overfull = [int(k) for k in np.flatnonzero(sizes > 2 * target) if (k and found[k - 1]) not in fixed]
        if not overfull:
            return found, sizes
        inside = rows.where(range_of("place", found).isin(overfull))
        more = np.union1d(found, _sample(inside, target / oversample)[oversample - 1 :: oversample])
        # A range that stays whole is one record, or records that cannot be parted.
        fixed |= {k and found[k - 1] for k in overfull} - set(np.setdiff1d(more, found))
        if len(more) == len(found):
            return found, sizes
        found = more


def around_groups(rows: DataFrame, edges: np.ndarray, most: float) -> np.ndarray:
    """Boundaries moved out of groups of equal texts whose sizes sum to at most ``most``."""
    if not len(edges):
        return edges
    group = 1 << GROUP_BITS
    starts = [int(e) // group * group for e in edges]

    def between(low: int, high: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("place").between(low, high), F.col("size"))), F.lit(0))

    sizes = rows.agg(*[between(s, s + group - 1) for s in starts], *[between(s, int(e) - 1) for s, e in zip(starts, edges)]).first()
    moved = []
    for edge, start, size, below in zip(edges.tolist(), starts, sizes, sizes[len(starts) :]):
        end = min(start + group, (1 << 63) - 1)
        moved.append(edge if size > most else start if 2 * below < size else end)
    return np.array(moved, np.int64)


def assign_shards(docs: DataFrame, n_shards: int = 8, n_ranges: int = 2048) -> DataFrame:
    """Put all documents into shards of nearly equal bytes.

    docs: doc_id, text. Size is the UTF-8 length plus one. Returns doc_id, size,
    text_crc32, shard and slot, which counts from 0 within the shard. Null texts count
    as empty. Shards differ by about the size of one range, of the largest record, or of a group of equal texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    low = (1 << GROUP_BITS) - 1
    rows = stored(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("place", F.col("hash").bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64("row").bitwiseAND(F.lit(low))))
        .drop("hash"),
        "records",
    )
    found, sizes = splitters(rows, n_ranges)
    middle = np.cumsum(sizes) - sizes / 2
    shards = np.minimum(middle * n_shards / max(sizes.sum(), 1), n_shards - 1).astype(np.int32)
    # Only the boundaries between shards are needed to place a record.
    edges = np.array([found[np.searchsorted(shards, s) - 1] for s in range(1, n_shards) if 0 < np.searchsorted(shards, s) <= len(found)], np.int64)
    edges = around_groups(rows, np.unique(edges), WHOLE_GROUP * sizes.sum() / n_shards)
    sharded = rows.withColumn("shard", range_of("place", np.unique(edges)))
    return number_rows(sharded, "shard").select("doc_id", "size", "text_crc32", "shard", F.col("number").cast("long").alias("slot"))
