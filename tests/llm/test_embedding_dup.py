"""Links against all cosines computed directly."""

import numpy as np
import pytest

from eventflow.llm.embedding_dup import cell_tables, linked_vectors


def plain_links(rows):
    """``{vec_id: (n_links, component_id)}`` by comparing everything with everything."""
    good = [(i, lab, np.array(v, float)) for i, v, lab in rows
            if i is not None and lab is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    near = {i: {j for j, other, w in good if j != i and lab == other and len(v) == len(w)
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98} for i, lab, v in good}
    found = {}
    for i, v, lab in rows:
        reached, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        found[i] = (len(near.get(i, ())), min(reached) if i is not None else None)
    return found


@pytest.mark.parametrize("block", [4096, 40, 4])
def test_links_equal_direct_comparison(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60 if i % 3 else 0] + rng.normal(0, 0.1, 16)).tolist(), i % 2) for i in range(400)]
    rows += [(400 + k, rows[k % 5][1], rows[k % 5][2]) for k in range(30)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, [None, 1.0], 1),
             (905, rows[0][1], None), (906, [3.0, 4.0], 1), (907, [6.0, 8.0], 1), (None, rows[0][1], 0)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows],
                                    "vec_id long, embedding array<float>, label int, n_links int")
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(vectors, block=block).collect()}
    assert got == plain_links(rows)
    assert linked_vectors(vectors.limit(0)).count() == 0


def test_large_labels_get_more_cells():
    assert cell_tables(0.5, 0.98) == (0, 1)
    lines, tables = cell_tables(1000, 0.98)
    assert lines > 5 and tables > 10
