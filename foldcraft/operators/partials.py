"""Distributed sums of vectors for iterative learners.

Iterative fits, such as Newton steps, need many small aggregations with new
parameters each time.  Compiling a fresh wide Spark expression per iteration
costs more than the pass itself, so each task instead reduces its partition with
vectorised NumPy to one vector of partial sums, and Spark adds these up in a
tree.  Only the total - whose size depends on the model, not on the data -
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def sum_partials(df: DataFrame, columns: list[str],
                 partial: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """Sum ``partial(batch)`` (a length-``size`` vector) over all rows of ``df``.

    ``partial`` must be additive over row subsets.
    """

    def reduce_partition(batches):
        total = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                total += partial(pdf)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = df.select(*columns).mapInPandas(reduce_partition, "sums binary")
    return parts.rdd.map(lambda row: np.frombuffer(row[0])).treeAggregate(
        np.zeros(size), np.add, np.add)
