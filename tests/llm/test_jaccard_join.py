"""Near-duplicate groups against a comparison of all pairs, on texts made up for the test."""

import random
import re

import pytest

from orderlens.llm import jaccard_join


def brute(rows, words, percent):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if len(found) < words:
            return {tuple(found)} if found else set()
        return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}

    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}
    changed = True
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(s), group[i]) for i, s in sets}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    shared = " ".join(word() for _ in range(30))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE  two"), (6, "two one"), (7, "É é É é É"), (8, "É é É é É")]
    for group in range(12):
        base = [word() for _ in range(draw.choice([12, 60, 150]))]
        for _ in range(draw.choice([1, 2, 9, 25])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2, 5])):
                copy[draw.randrange(len(copy))] = word()
            rows.append((100 + len(rows), " ".join(copy) + (" " + shared if group % 3 == 0 else "")))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
@pytest.mark.parametrize("part", [600_000, 700])
def test_matches_all_pairs(spark, rows, monkeypatch, words, percent, part):
    monkeypatch.setattr(jaccard_join, "PART", part)
    found = jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), words, percent)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == brute(rows, words, percent)


def test_region_cells_lose_no_link(rows, monkeypatch):
    sets = [s for s in jaccard_join.shingle_sets([t for _, t in rows], 4) if len(s)]
    whole = jaccard_join.link_region(sets, 85)
    monkeypatch.setattr(jaccard_join, "LEAF", 10)
    assert jaccard_join.link_region(sets, 85).tolist() == whole.tolist()


def test_empty_table_and_null_id(spark):
    none = spark.createDataFrame([], "doc_id long, text string, n string")
    assert jaccard_join.jaccard_components(none).collect() == []
    odd = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (9, "a b c")], "doc_id long, text string")
    found = sorted(jaccard_join.jaccard_components(odd).collect(), key=str)
    assert [(r["doc_id"], r["component_id"]) for r in found] == [(3, 3), (3, 3), (9, 3), (None, None)]


def test_short_text_of_a_repeated_id_keeps_its_links(spark):
    short, long = [f"s{i}" for i in range(40)], " ".join(f"l{i}" for i in range(4000))
    rows = [(3, long), (3, " ".join(short)), (3, None), (8, " ".join([*short[:-1], "other"])), (9, long + " end")]
    found = jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["component_id"]) for r in found.collect()) == [(3, 3), (3, 3), (3, 3), (8, 3), (9, 3)]
