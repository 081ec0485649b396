"""Vector searches against all pairs."""

import numpy as np

from barwise.llm import shard_search
from barwise.llm.inner_product import nearest_by_product
from barwise.llm.vantage_points import nearest_by_cosine


def frame(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(700, 8)))]
    rows += [(1000 + i, rows[50][1]) for i in range(200)]  # equal vectors
    rows += [(2000, None), (2050, [1.0, None] * 4), (2100, [float("nan")] * 8), (2150, [0.0] * 8), (2200, [1.0, 2.0])]
    return rows, spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, score int")


def wanted(rows, measure, zero):
    ids = np.array([i for i, v in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all() and (zero or any(v))])
    vectors = np.array([np.float32(dict(rows)[i]) for i in ids], float)
    out = {}
    for q in np.flatnonzero(ids % 50 == 0):
        scores = measure(vectors, vectors[q])
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        out[int(ids[q])] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, float(r.score)))
    return out


def test_products_are_exact_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(shard_search, "SHARD_ROWS", 300)
    rows, embeddings = frame(spark)
    whole = lambda v: np.floor(256 * v)
    assert found(nearest_by_product(embeddings)) == wanted(rows, lambda a, b: whole(a) @ whole(b), True)


def test_cosines_are_exact_without_relaxation_and_near_with_it(spark, monkeypatch):
    monkeypatch.setattr(shard_search, "SHARD_ROWS", 300)
    rows, embeddings = frame(spark)
    cosine = lambda a, b: np.round(a @ b / np.linalg.norm(a, axis=1) / np.linalg.norm(b), 12)
    want = wanted(rows, cosine, False)
    exact, relaxed = found(nearest_by_cosine(embeddings, relaxation=1)), found(nearest_by_cosine(embeddings))
    for query, best in want.items():
        assert np.allclose([s for _, s in exact[query]], [s for _, s in best])
    hits = sum(s >= best[-1][1] - 1e-9 for query, best in want.items() for _, s in relaxed[query])
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_products_beyond_the_exact_range_of_doubles(spark):
    rows = [(50, [3e4, 1.0]), (1, [3e9, 1 / 256]), (2, [3e9, 2 / 256]), (3, [3e9, 2 / 256])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_by_product(embeddings, top=2).orderBy("rank").collect()
    first = 256 * 30_000 * 256 * 3_000_000_000 + 256 * 2
    assert [(r.vec_id, r.score) for r in got] == [(2, first), (3, first)]


def test_no_vectors(spark):
    empty = frame(spark)[1].where("vec_id < 0")
    assert nearest_by_product(empty).count() == nearest_by_cosine(empty).count() == 0
