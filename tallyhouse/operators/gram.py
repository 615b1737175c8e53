"""Gram matrix of a tall sparse matrix, for pairwise sums without materializing the pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram_matrix(df: DataFrame, tile_width: int = 1024) -> DataFrame:
    """Return the upper triangle of X'X as `i`, `j` and `total`, with i <= j and zeros omitted.

    Each row of X is given as `columns`, an array of distinct bigint indices, and `weights`, their
    double values. Each task multiplies its own rows, one batch and column tile at a time, and Spark
    sums the partial results. Memory per task is bounded, and rows are never exploded into pairs.
    """

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx = batch["columns"].value_parent_indices().to_numpy()
            labels, col_idx = np.unique(
                batch["columns"].flatten().to_numpy(), return_inverse=True
            )
            weights = batch["weights"].flatten().to_numpy()

            def build_tile(start: int) -> np.ndarray:
                dense = np.zeros((len(batch), min(tile_width, len(labels) - start)))
                in_tile = (col_idx >= start) & (col_idx < start + tile_width)
                dense[row_idx[in_tile], col_idx[in_tile] - start] = weights[in_tile]
                return dense

            for i_start in range(0, len(labels), tile_width):
                left = build_tile(i_start)
                for j_start in range(i_start, len(labels), tile_width):
                    totals = (
                        np.triu(left.T @ left)
                        if i_start == j_start
                        else left.T @ build_tile(j_start)
                    )
                    i, j = totals.nonzero()
                    entries = [labels[i_start + i], labels[j_start + j], totals[i, j]]
                    yield pa.record_batch(entries, names=["i", "j", "total"])

    partial_sums = df.select("columns", "weights").mapInArrow(
        multiply_batches, "i long, j long, total double"
    )
    return partial_sums.groupBy("i", "j").agg(F.sum("total").alias("total"))
