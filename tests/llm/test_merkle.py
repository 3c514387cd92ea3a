"""The Merkle manifest against trees built whole in memory, on made-up documents."""

import hashlib

import pytest
from pyspark.sql import functions as F

from orderlens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, proof string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings on the way to it."""
    level, paths = [(x, [i]) for i, x in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i : i + 8] for i in range(0, len(level), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    paths[i] += [x for x, _ in run[:k] + run[k + 1 :]]
        level = [(digest(*[x for x, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], paths


def plain_manifest(rows):
    groups = {}
    for r in rows:
        leaf = digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r])
        groups.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[x])]) for x in langs]
    root, above = plain_tree([subroot for subroot, _ in trees])
    found = []
    for x, (subroot, paths), upper in zip(langs, trees, above, strict=True):
        found += [(i if known else None, leaf, subroot, root, digest(*path, *upper)) for (known, i, leaf), path in zip(sorted(groups[x]), paths, strict=True)]
    return sorted(found, key=str)


def documents(counts):
    rows = [(i, f"s{i % 3}", lang, None if i % 4 == 0 else i, None if i % 5 == 0 else f"Té {i}") for lang, n in counts.items() for i in range(n)]
    return [(i if row[0] % 11 else row[0], *row[1:]) for i, row in enumerate(rows)]


@pytest.mark.parametrize("counts", [{"a": 1}, {"a": 9, None: 1, "": 8, "é": 65}, {"a": 9000, "b": 1, "Z": 4097}, {str(i): i % 3 + 1 for i in range(70)}])
def test_every_digest(spark, counts):
    rows = documents(counts)
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(5)
    found = merkle.merkle_manifest(docs, old=F.col("proof")).withColumn("to", merkle.fold(F.col("leaf"), F.col("proof"))).withColumn("siblings", merkle.siblings_digest(F.col("proof"))).collect()
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found), key=str) == plain_manifest(rows)
    assert all(r["to"] == r["root"] and r["old"] == "clash" for r in found)


def test_nulls_repeated_rows_and_none(spark):
    rows = [(None, None, None, None, None), (3, "s", None, 1, "x" * 100_000), (3, "s", None, 1, "y"), (3, "s", None, 1, "y")]
    found = merkle.merkle_manifest(spark.createDataFrame([(*r, 1, "") for r in rows], SCHEMA)).withColumn("siblings", merkle.siblings_digest(F.col("proof"))).collect()
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found), key=str) == plain_manifest(rows)
    assert merkle.merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
