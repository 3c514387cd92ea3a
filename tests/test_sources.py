"""CSV reading, reject listing, all-or-nothing loading, export and manifests on small made-up files."""

import gzip
import hashlib
import os
import random

import pytest

from orderlens.schemas import CATEGORY_NAMES, ORDER_REVIEWS, SPECS, TABLE_NAMES
from orderlens.sources import csv_io, loader, manifest
from orderlens.sources.csv_io import SourceError


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return str(path)


# Made-up review rows for the test: a quoted line break, doubled quotes, an emoji, the text NA and
# an empty (NULL) score.
REVIEWS_CSV = (
    "﻿review_row_id,review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
    '1,r1,o1,5,NA,"line one\r\nline two ""quoted"" 🙂",2018-01-01 00:00:00,2018-01-02 10:11:12\n'
    "2,r2,o1,,,  spaced  ,2018-01-01 00:00:00,\n"
    "3,r3,o2,4.0,,ok,2018-02-30 00:00:00,2018-03-01 00:00:00\n"
)


def test_reads_quoted_records_and_lists_rejects(spark, tmp_path):
    path = write(tmp_path / "order_reviews.csv", REVIEWS_CSV)
    csv_io.check_header(spark, path, ORDER_REVIEWS)
    strings = csv_io.read_strings(spark, path, ORDER_REVIEWS)
    typed, rejects = csv_io.cast_with_rejects(strings, ORDER_REVIEWS)
    rows = {r["review_row_id"]: r for r in typed.collect()}
    assert rows[1]["review_comment_message"] == 'line one\r\nline two "quoted" 🙂'
    assert rows[1]["review_comment_title"] == "NA"
    assert rows[2]["review_score"] is None and rows[2]["review_comment_message"] == "  spaced  "
    bad = sorted((r["line_number"], r["column_name"], r["value"]) for r in rejects.collect())
    assert bad == [(3, "review_creation_date", "2018-02-30 00:00:00"), (3, "review_score", "4.0")]


def test_header_must_match_exactly(spark, tmp_path):
    path = write(tmp_path / "category_names.csv", "Product_Category_Name,product_category_name_english\na,b\n")
    with pytest.raises(SourceError):
        csv_io.check_header(spark, path, CATEGORY_NAMES)
    with pytest.raises(SourceError):
        csv_io.check_header(spark, str(tmp_path / "missing.csv"), CATEGORY_NAMES)


def minimal_sources(tmp_path, reviews_text):
    files = {}
    for n in TABLE_NAMES:
        header = ",".join(SPECS[n].columns)
        files[n] = write(tmp_path / f"{n}.csv", header + "\n")
    files["category_names"] = write(tmp_path / "category_names.csv", "product_category_name,product_category_name_english\nbeleza,beauty\n")
    files["order_reviews"] = write(tmp_path / "order_reviews.csv", reviews_text)
    return files


def test_load_is_all_or_nothing(spark, tmp_path):
    target = str(tmp_path / "tables")
    with pytest.raises(SourceError):
        loader.load_source_tables(spark, minimal_sources(tmp_path, REVIEWS_CSV), target)
    assert not os.path.exists(target) or not os.listdir(target)

    good = REVIEWS_CSV.rsplit("3,r3", 1)[0]
    report = {r["table_name"]: (r["rows_read"], r["rows_loaded"]) for r in loader.load_source_tables(spark, minimal_sources(tmp_path, good), target).collect()}
    assert report["order_reviews"] == (2, 2) and report["category_names"] == (1, 1)
    assert loader.read_published(spark, target, "order_reviews").count() == 2
    with pytest.raises(FileExistsError):
        loader.load_source_tables(spark, minimal_sources(tmp_path, good), target)
    loader.load_source_tables(spark, minimal_sources(tmp_path, good), target, replace=True)
    assert loader.read_published(spark, target, "order_reviews").count() == 2


def test_export_refuses_overwrite_and_reads_back(spark, tmp_path):
    df = spark.createDataFrame([(f"k{i:03d}", i if i % 7 else None) for i in range(200)], "order_id string, v int").repartition(5)
    target = str(tmp_path / "out")
    csv_io.export_csv(df, target, ["order_id", "v"], ["order_id"])
    summary = csv_io.read_back_summary(spark, target, "order_id", ["order_id", "v"]).first()
    assert (summary["data_rows"], summary["distinct_keys"], summary["first_key"], summary["last_key"]) == (200, 200, "k000", "k199")
    assert summary["header"] == "order_id,v"
    with pytest.raises(FileExistsError):
        csv_io.export_csv(df, target, ["order_id", "v"], ["order_id"])


def test_an_export_is_read_back_once(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", None)], "order_id string, v int")
    found = csv_io.export_verified_csv(df, str(tmp_path / "out"), ["order_id"])
    assert found.inputFiles() == [] and tuple(found.first()) == (2, 2, "a", "b", "order_id,v")


def test_manifest_digest(spark, tmp_path):
    a = write(tmp_path / "a.parquet", "same bytes")
    write(tmp_path / "b.parquet", "same bytes")
    write(tmp_path / "c.txt", "ignored")
    rows = {r["file_name"]: r for r in manifest.file_manifest(spark, str(tmp_path)).collect()}
    assert set(rows) == {"a.parquet", "b.parquet"}
    digest = hashlib.sha256(open(a, "rb").read()).hexdigest().upper()
    assert rows["a.parquet"]["sha256"] == digest == rows["b.parquet"]["sha256"]
    assert rows["a.parquet"]["size_bytes"] == 10


def test_large_files_are_hashed_in_parts(spark, tmp_path, monkeypatch):
    # Made-up bytes for the test: any values, line breaks of all kinds, byte order marks and no text encoding.
    noise = random.Random(3).randbytes(60_000)
    contents = {
        "noise": noise,
        "ends with a line break": noise + b"\n",
        "marked": b"\xef\xbb\xbf" + noise,
        "marked, with breaks": b"\xef\xbb\xbf\n\r\n" + noise + b"\r\n\n",
        "breaks": b"\n" * 9_000,
        "no break": b"x" * 9_000,
        "small": b"few bytes",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.parquet").write_bytes(content)
    (tmp_path / "packed.parquet.gz").write_bytes(gzip.compress(noise))
    monkeypatch.setattr(manifest, "PART_BYTES", 7_000)
    monkeypatch.setattr(manifest, "PIECE_BYTES", 500)
    carried = []
    monkeypatch.setattr(manifest, "_digests", lambda lines, sizes, whole=manifest._digests: carried.extend(sizes) or whole(lines, sizes))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000b")
    try:
        rows = {r["file_name"]: (r["size_bytes"], r["sha256"]) for r in manifest.file_manifest(spark, str(tmp_path), "*.parquet*").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == {p.name: (p.stat().st_size, hashlib.sha256(p.read_bytes()).hexdigest().upper()) for p in tmp_path.iterdir()}
    assert len(carried) == 6


def test_read_csv_inferred_types_and_dates(spark, tmp_path):
    from orderlens.sources.csv_io import read_csv_inferred

    # Made-up rows for the test: a quoted line break, an empty cell and an unparseable date.
    path = tmp_path / "orders.csv"
    path.write_text(
        "order_id,items,price,purchased,note\n"
        'a,1,10.5,2017-01-02 03:04:05,"two\nlines"\n'
        "b,2,,2017-13-40 00:00:00,plain\n"
        "c,3,7.25,,\n",
        encoding="utf-8",
    )
    df = read_csv_inferred(spark, str(path), ["purchased"])
    types = dict(df.dtypes)
    assert types["items"] == "int"
    assert types["price"] == "double"
    assert types["purchased"] == "timestamp_ntz"
    rows = {r["order_id"]: r for r in df.collect()}
    assert len(rows) == 3
    assert str(rows["a"]["purchased"]) == "2017-01-02 03:04:05"
    assert rows["b"]["purchased"] is None
    assert rows["c"]["purchased"] is None
    assert rows["a"]["note"] == "two\nlines"
    assert rows["b"]["price"] is None


def test_manifest_lists_part_files(spark, tmp_path):
    from orderlens.plans.io import file_manifest

    for n in TABLE_NAMES:
        (tmp_path / f"{n}.parquet").mkdir()
        write(tmp_path / f"{n}.parquet" / "part-0.parquet", n)
        write(tmp_path / f"{n}.parquet" / "part-1.parquet", n)
    write(tmp_path / "other.parquet", "of no source table")
    write(tmp_path / "notes.txt", "no Parquet file")
    assert file_manifest(spark, str(tmp_path)).count() == 2 * len(TABLE_NAMES) + 1
    assert file_manifest(spark, str(tmp_path), "*.txt").count() == 1


def test_records_with_a_wrong_number_of_fields_are_rejected(spark, tmp_path):
    header = "product_category_name,product_category_name_english\n"
    path = write(tmp_path / "category_names.csv", header + "a,b\nc,d,EXTRA\ne\n")
    typed, rejects = csv_io.cast_with_rejects(csv_io.read_strings(spark, path, CATEGORY_NAMES), CATEGORY_NAMES)
    assert {(r["line_number"], r["column_name"], r["value"]) for r in rejects.collect()} == {(2, "_record", "c,d,EXTRA"), (3, "_record", "e")}


def test_export_keeps_outer_spaces(spark, tmp_path):
    df = spark.createDataFrame([("a", "  padded "), ("b", None)], "order_id string, v string")
    target = str(tmp_path / "out")
    csv_io.export_csv(df, target, ["order_id", "v"], ["order_id"])
    assert "a,  padded \n" in "".join(p.read_text() for p in (tmp_path / "out").glob("part-*.csv")).replace('"', "")


def test_many_files_load_like_one_and_reviews_get_ids(spark, tmp_path):
    header, *_ = REVIEWS_CSV.lstrip("\ufeff").splitlines()
    rows = [f'r{i},o{i % 4},{i % 5 + 1},,"two\nlines {i}",2018-01-01 00:00:00,' for i in range(30)]
    bare = header.removeprefix("review_row_id,") + "\n"
    one, many = minimal_sources(tmp_path, ""), minimal_sources(tmp_path, "")
    one["order_reviews"] = write(tmp_path / "one.csv", bare + "\n".join(rows) + "\n")
    (tmp_path / "parts").mkdir()
    for k in range(3):
        write(tmp_path / "parts" / f"part-{k}.csv", bare + "\n".join(rows[10 * k : 10 * k + 10]) + "\n")
    many["order_reviews"] = str(tmp_path / "parts")
    for sources, target in ((one, "a"), (many, "b")):
        report = {r["table_name"]: tuple(r)[1:] for r in loader.load_source_tables(spark, sources, str(tmp_path / target)).collect()}
        assert report["order_reviews"] == (30, 30)
        loaded = loader.read_published(spark, str(tmp_path / target), "order_reviews").orderBy("review_row_id").collect()
        assert [(r["review_row_id"], r["review_id"], r["review_comment_message"]) for r in loaded] == [(i + 1, f"r{i}", f"two\nlines {i}") for i in range(30)]

    write(tmp_path / "parts" / "part-1.csv", bare + "r,o,five,,,2018-01-01 00:00:00,\n")
    with pytest.raises(SourceError, match=r"'parts', 11, 'review_score', 'five'"):
        loader.load_source_tables(spark, many, str(tmp_path / "c"))
    write(tmp_path / "parts" / "part-1.csv", header + "\n")
    with pytest.raises(SourceError, match="part-1.csv"):
        loader.load_source_tables(spark, many, str(tmp_path / "c"))


def test_load_runs_again_after_a_hard_stop(spark, tmp_path, monkeypatch):
    sources, target = minimal_sources(tmp_path, REVIEWS_CSV.rsplit("3,r3", 1)[0]), str(tmp_path / "tables")
    with monkeypatch.context() as stopped:
        # As if the process ended before the new version took effect: nothing is cleaned up.
        stopped.setattr(loader, "delete_own", lambda *_: None)
        stopped.setattr(loader.pointer, "switch", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            loader.load_source_tables(spark, sources, target)
    assert os.listdir(target)
    with pytest.raises(FileNotFoundError):
        loader.read_published(spark, target, "order_reviews")
    loader.load_source_tables(spark, sources, target)
    assert loader.read_published(spark, target, "order_reviews").count() == 2
