"""Source targets and the documents that fill them."""

import pytest

from tidemark.llm import mixing


def expected_targets(sizes):
    """Share by weight, cut what is above three times the size, and share the rest again."""
    total, names = sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {n: i % 3 + 1 for i, n in enumerate(names)}
    fixed = {}
    while True:
        free = [n for n in names if n not in fixed]
        level = (total - sum(fixed.values())) / sum(weight[n] for n in free) if free else 0
        above = [n for n in free if level * weight[n] > 3 * sizes[n]]
        if not above:
            return fixed | {n: level * weight[n] for n in free}
        fixed |= {n: 3 * sizes[n] for n in above}


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 900, "b": 10, "c": 20, None: 5}, {"x": 5}, {"a": 0, "b": 7}, {"a": 1, "b": 1, "c": 400, "d": 2, "e": 1}])
def test_targets(spark, sizes):
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(expected_targets(sizes))


def test_sources_reach_their_targets(spark, documents, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 7)  # several key ranges per source
    rows = [(i, "w " * (i % 13), "en", "abc"[min(i % 10, 2)]) for i in range(300)] + [(300, None, "en", None), (1, "x y", "en", "a")]
    out = mixing.mix_sources(documents(rows)).collect()
    assert len(out) == len(rows)
    by_source = {}
    for r in out:
        assert r.taken <= 3 * r["size"]
        by_source.setdefault((r.source, r.target), []).append(r.taken)
    for (_, target), taken in by_source.items():
        assert abs(sum(taken) - target) <= 1
    again = mixing.mix_sources(documents(rows[::-1])).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))


def test_mix_returns_whole_documents(documents, clashing):
    rows = [(i, "w " * 10, "en", "ab"[i % 2 or i > 20]) for i in range(58)]
    docs = clashing(documents([*rows, (None, "no id " * 5, "en", "b"), (None, "none too " * 5, "en", "b")]))
    out = mixing.take_mix(docs)
    assert out.columns == docs.columns
    assert out.where("source = 'a'").count() == 20 and out.where("source = 'b'").count() == 40
    assert out.where("doc_id is null").select("text").distinct().count() == 2  # target b exceeds its size
    assert mixing.take_mix(documents([])).count() == 0
    assert mixing.take_mix(documents([(1, ""), (2, None)])).count() == 0
