import hashlib

import numpy as np
import pytest

from factorlab.llm.vector_codes import embedding_codes, encode_vectors, exact_product


def plain_codes(rows, scale=1024, parts=4, entries=256, rounds=4):
    """The same by loops over Python's own integers."""
    rows = sorted((k, [int(np.floor(scale * float(x))) for x in v]) for k, v in rows)
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v in rows] for p in range(parts)]
    books = [[list(v) for v in own[:entries]] for own in cut]

    def nearest(v, book):
        far = [sum((a - b) ** 2 for a, b in zip(v, e)) for e in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for p in range(parts):
            own = [[] for _ in books[p]]
            for v in cut[p]:
                own[nearest(v, books[p])[0]].append(v)
            books[p] = [[sum(x) // len(vs) for x in zip(*vs)] if vs else e for e, vs in zip(books[p], own)]
    found = [[nearest(v, books[p]) for v in cut[p]] for p in range(parts)]
    text = ",".join(str(x) for b in books for e in b for x in e)
    return ({k: ([f[i][0] for f in found], sum(f[i][1] for f in found)) for i, (k, _) in enumerate(rows)},
            hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("size", [10, 2 ** 20, 2 ** 28])
def test_products_are_exact(size):
    random = np.random.default_rng(size)
    a, b = (random.integers(-size, size + 1, (n, 33)) for n in (7, 5))
    assert exact_product(a, b).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()


def test_codes_are_those_of_plain_loops(spark):
    random = np.random.default_rng(3)
    rows = [(int(i), random.normal(size=8).tolist()) for i in random.permutation(120)]
    rows += [(200 + i, rows[5][1]) for i in range(20)] + [(300, [1e4] * 8), (301, [-1e4] * 8)]
    odd = [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, [float("-inf")] * 8)]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows + odd], "id long, v array<double>, code string").repartition(6)
    got = encode_vectors(table, "id", "v", entries=20).collect()
    expected, digest = plain_codes(rows, entries=20)
    assert {r["key"]: (r["code"], r["error"]) for r in got} == expected
    assert {r["codebooks"] for r in got} == {digest}
    longer = table.union(spark.createDataFrame([(-1, [1.0] * 9, "x")], table.schema))
    assert {r["key"]: r["code"] for r in encode_vectors(longer, "id", "v", entries=20).collect()} == {
        **{k: c for k, (c, _) in expected.items()}, -1: [0] * 4}
    assert encode_vectors(table.limit(0), "id", "v").count() == 0


def test_errors_add_up_by_label(spark, scratch_dir):
    rows = [(i, [float(i % 7), 0.5, i * 0.25, 1.0], None if i % 3 == 0 else i % 3) for i in range(400)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = {r["vec_id"]: r for r in embedding_codes(spark, scratch_dir).collect()}
    expected, digest = plain_codes([r[:2] for r in rows])
    for i, (code, error) in expected.items():
        assert (got[i]["code"], got[i]["error"]) == ("".join(f"{c:02x}" for c in code), error)
        assert got[i]["label_error"] == sum(e for j, (_, e) in expected.items() if rows[j][2] == rows[i][2])
        assert got[i]["codebooks_sha256"] == digest
