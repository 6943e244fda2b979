"""Sums over all rows of arrays that NumPy makes from them: one partial sum a partition, added up in two steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that add up the partitions' sums before the driver adds theirs.
ADDERS = 32


def pooled_sums(rows: DataFrame, summarise: Callable[[pd.DataFrame], dict[int, np.ndarray]],
                parts: int | None = None) -> dict[int, np.ndarray]:
    """For each key that ``summarise`` gives for a batch of rows, the sum of its arrays over all batches.

    The arrays of a key all have one length. What travels is one array for each key and
    partition, and the driver gets at most ``ADDERS`` for each key. They are added in the
    order of the partitions, so the same partitions give the same sums to the last bit.
    ``parts`` is the number of partitions where it is known: a few need no task to add them.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            if len(batch):
                for key, value in summarise(batch).items():
                    total[key] = total[key] + value if key in total else np.asarray(value, float)
        if total:
            yield pd.DataFrame({"part": TaskContext.get().partitionId(), "key": list(total), "value": list(total.values())})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        return pd.DataFrame({"part": group["part"].iloc[:1], "key": group["key"].iloc[:1],
                             "value": [np.sum(np.stack(group["value"].to_list()), axis=0)]})

    schema = "part int, key int, value array<double>"
    added = rows.mapInPandas(run, schema)
    if parts is None or parts > ADDERS:
        added = added.groupBy("key", F.pmod("part", F.lit(ADDERS))).applyInPandas(add, schema)
    added = added.toPandas()
    return {int(key): add(group)["value"].iloc[0] for key, group in added.groupby("key")}
