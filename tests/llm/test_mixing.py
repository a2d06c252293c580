"""Source mixing: targets by hand, and what the mix takes of every source."""

from collections import Counter, defaultdict

from eventflow.llm.mixing import WEIGHTS_IN_TURN, mixed, service_plan


def test_targets_fill_up_and_share_the_excess(spark):
    # Source a is small: its target stops at three times its size, the others share the rest 2 to 3.
    rows = ([(i, "a", "one two", 0) for i in range(10)] + [(100 + i, "b", "w " * 5, 0) for i in range(100)]
            + [(300 + i, None, "x y z", 0) for i in range(100)] + [(500, "b", None, 0), (501, "b", " \n", 0)])
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    plan = service_plan(docs, "array(10, 2, 3)[place]").collect()
    assert len(plan) == len(rows)
    total, targets, taken = 20 + 500 + 300, {}, defaultdict(int)
    for r in plan:
        targets[r.source] = r.target
        taken[r.source] += r.copies * r.size
        assert r.copies <= 3 and (r.size > 0 or r.copies == 0)
    assert {s: round(t, 6) for s, t in targets.items()} == {
        "a": 60, "b": (total - 60) * 2 / 5, None: (total - 60) * 3 / 5}
    assert all(abs(taken[s] - targets[s]) <= 5 for s in targets)


def test_mix_repeats_documents_interleaves_sources_and_agrees_on_reruns(spark):
    rows = [(i, "ab"[i % 2], "w " * (1 + i % 7), i) for i in range(400)] + [(None, "b", "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, taken_at long")
    plan = {r.doc_id: r.copies for r in service_plan(docs, WEIGHTS_IN_TURN).collect()}
    got = [tuple(r) for r in mixed(docs, WEIGHTS_IN_TURN).collect()]
    assert Counter(r[0] for r in got) == Counter({i: n for i, n in plan.items() if n})
    assert set(got) <= set(rows)
    assert got == [tuple(r) for r in mixed(docs.repartition(7), WEIGHTS_IN_TURN).collect()]
    half = Counter(r[1] for r in got[:len(got) // 2])
    assert half["b"] > 1.5 * half["a"] > 0
    assert mixed(docs.limit(0), WEIGHTS_IN_TURN).count() == 0
