"""Close embeddings, compared with all pairs."""

import numpy as np

from tidemark.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, first string"


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    vectors = [(c + s * rng.standard_normal(16)).astype(np.float32) for c in centres for s in (0, 0.02, 0.1, 0.12, 0.15, 0.2)]
    vectors += vectors[:30]
    labels = [int(i % 7 > 0) for i in range(len(vectors))]
    rows = [(i, v.tolist(), k, "x") for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 0, "x"), (1001, [0.0] * 16, 0, "x"), (1002, [float("nan")] * 16, 0, "x"), (1003, [None] * 16, 0, "x"),
           (1004, rows[0][1], None, "x"), (1005, [1.0, 2.0], 0, "x"), (1006, [2.0, 4.0], 0, "x"), (1007, [], 0, "x")]
    out = {r.vec_id: r for r in embedding_dedup.find_close_vectors(
        spark.createDataFrame(rows + odd, SCHEMA), leaf_rows=40).collect()}
    unit = np.array(vectors, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels) & ~np.eye(len(unit), dtype=bool)
    assert links.sum() > 100
    found = np.array([out[i].n_links for i in range(len(unit))])
    assert (found <= links.sum(1)).all() and found.sum() >= 0.99 * links.sum()
    for i, row in enumerate(links):
        assert out[i].kept == (out[i].component_id == i)
        if found[i] == row.sum():
            assert {out[j].component_id for j in np.flatnonzero(row)} <= {out[i].component_id}
    for i in (1000, 1001, 1002, 1003, 1004, 1007):
        assert (out[i].n_links, out[i].component_id, out[i].kept) == (0, i, True)
    assert (out[1006].n_links, out[1006].component_id) == (1, 1005)


def test_empty_table(spark):
    assert embedding_dedup.find_close_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
