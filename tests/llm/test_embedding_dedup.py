"""Embedding links against exact cosines of all pairs."""

import numpy as np

from mercurio.llm.embedding_dedup import embedding_links


def plain(rows, least=0.98):
    def unit(v):
        if v is None or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v, float) / np.linalg.norm(v)
    units = [(i, label, unit(v)) for i, label, v in rows]  # those of another length have no cosine
    links = {i: [j for j, m, w in units if i != j and v is not None and w is not None and label is not None
                 and m == label and len(v) == len(w) and float(v @ w) >= least] for i, label, v in units}
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


def test_links_equal_exact_cosines_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 20))
    near = base[:150] + rng.normal(size=(150, 20)) * rng.uniform(0.02, 0.4, size=(150, 1))
    dense = base[7] + rng.normal(size=(200, 20)) * 0.05
    vectors = np.concatenate([base, near, dense, np.repeat(base[:1], 30, 0)]).astype(np.float32)
    rows = [(i, int(i % 150 % 2), [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None, rows[0][2]), (1001, 0, None), (1002, 0, [0.0] * 20), (1003, 0, [float("nan")] + [1.0] * 19),
             (1004, 0, [None] + [1.0] * 19), (1005, 0, [float("inf")] * 20), (1006, 0, [])]
    # A few vectors of two rarer lengths, some alike.
    rows += [(1100 + i, 0, [1.0, 0.001 * i, float(i % 3)]) for i in range(9)] + [(1200, 1, [2.0]), (1201, 1, [3.0]), (1202, 1, [-3.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links(df).collect()}
    assert got == plain(rows)


def test_unusable_vectors_and_empty_tables(spark):
    df = spark.createDataFrame([(1, 0, None), (2, None, [1.0])], "vec_id long, label int, embedding array<float>")
    assert {tuple(r) for r in embedding_links(df).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}
    assert embedding_links(df.limit(0)).collect() == []
