"""Array columns as number matrices, and sums over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, column: str, limit: float) -> tuple[DataFrame, int]:
    """Rows whose vector has only numbers below ``limit`` in size, and the vectors' length.

    Null vectors and vectors with null, NaN or infinite entries go. All vectors should
    have one length; if not, the most common length counts (of equally common ones the
    smallest) and vectors of any other length go as well.
    """
    vector = F.col(column)
    rows = rows.where(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < limit)) & (F.size(vector) > 0))
    length = rows.agg(F.mode(F.size(vector), True)).first()[0] or 0
    return rows.where(F.size(vector) == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of equal length, without nulls, as the rows of a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)


def summed_products(rows: DataFrame, column: Column, numbers: Callable[[pa.Array], np.ndarray], kind: str) -> dict[tuple[int, int], object]:
    """The sum over all rows of v[i] * v[j] for i <= j, where ``numbers`` gives the vectors v.

    kind "decimal(38,0)" sums whole numbers exactly, "double" sums doubles. Each task
    sums its own rows first, and only the finished sums reach the driver.
    """
    exact = kind != "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            values = numbers(batch.column(0))
            if exact and len(values) and len(values) * int(np.abs(values).max()) ** 2 >= 1 << 53:
                values = values.astype(np.int64).astype(object)  # beyond what doubles add exactly
            product = values.T @ values
            if exact and product.dtype != object:
                product = product.astype(np.int64).astype(object)
            total = product if total is None else total + product
        if total is not None:
            i, j = np.triu_indices(len(total))
            sums = total[i, j].tolist()
            values = pa.array([Decimal(x) for x in sums], pa.decimal128(38, 0)) if exact else pa.array(sums, pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), values], ["i", "j", "total"])

    found = rows.select(column.alias("v")).mapInArrow(add, f"i long, j long, total {kind}").groupBy("i", "j").agg(F.sum("total").alias("total"))
    return {(r.i, r.j): int(r.total) if exact else r.total for r in found.collect()}
