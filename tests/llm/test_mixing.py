"""Mixtures of sources against a plain computation of the targets."""

import pytest

from orderlens.llm import mixing


def plain_targets(sizes, share=1.5, most=2.0, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full, target = share * sum(sizes.values()), set(), {}
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        left = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / left for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 1000, "b": 10, "c": 500, "d": 2000, None: 70}, {"a": 10}, {None: 5, "é": 5000, "z": 1}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mixture_repeats_rows_and_comes_near_its_targets(spark):
    rows = [(i, ["a", "b", None][i % 7 % 3], " ".join(["w"] * (i % 50)), "x") for i in range(2000)] + [(5000, "a", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mixing_plan string")
    report = mixing.mixing_report(docs).collect()
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    times = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(r["taken"] == r["size"] * times.get(r["doc_id"], 0) and r["taken"] <= 2 * r["size"] for r in report)
    for source in ("a", "b", None):
        own = [r for r in report if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
    assert sorted(map(tuple, report), key=str) == sorted(map(tuple, mixing.mixing_report(docs.repartition(5)).collect()), key=str)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mixing_report(none).collect() == [] and mixing.mix_sources(none).collect() == []
