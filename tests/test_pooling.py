import numpy as np
import pytest

from factorlab.operators.pooling import pooled_sums


def moments(batch):
    return {int(k): np.array([len(g), *np.stack(g["x"].to_list()).sum(axis=0)]) for k, g in batch.groupby("k")}


@pytest.mark.parametrize("parts", [1, 7, 70])
def test_sums_are_those_of_all_rows(spark, parts):
    rows = [(i % 3, [float(i), i * 0.5]) for i in range(200)]
    table = spark.createDataFrame(rows, "k int, x array<double>").repartition(parts)
    found, few = pooled_sums(table, moments), pooled_sums(table, moments, parts)
    assert set(found) == {0, 1, 2}
    for k in found:
        assert found[k].tolist() == few[k].tolist() == [sum(r[0] == k for r in rows), *np.sum([r[1] for r in rows if r[0] == k], axis=0)]


def test_no_rows_give_no_sums(spark):
    assert pooled_sums(spark.createDataFrame([], "k int, x array<double>"), moments) == {}
