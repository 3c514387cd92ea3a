"""The streaming selection equals the batch selection, including a late answer and a restart."""

import datetime as dt

from orderlens.operators import reviews as R
from orderlens.schemas import ORDER_REVIEWS
from orderlens.streaming import reviews as S


def rows(items):
    return [(r, rid, o, s, None, None, c, a) for r, rid, o, s, c, a in items]


def test_stream_matches_batch_across_restart(spark, tmp_path):
    d = dt.datetime
    first = rows([(1, "a", "o1", 5, d(2018, 1, 1), d(2018, 1, 2)), (2, "b", "o2", 3, d(2018, 1, 1), None), (3, "c", "o3", 9, d(2018, 1, 1), None)])
    # Made-up late arrivals: an answer months later for o1, a tie for o2, a first valid score for o3.
    late = rows([(4, "d", "o1", 1, d(2018, 1, 1), d(2018, 6, 1)), (5, "b", "o2", 2, d(2018, 1, 1), None), (6, "e", "o3", 4, d(2018, 1, 3), None)])
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    spark.createDataFrame(first, ORDER_REVIEWS.schema).coalesce(1).write.parquet(f"{src}/b0")
    S.start(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    before = {r["order_id"]: r["review_row_id"] for r in S.current_selection(spark, out).collect()}
    assert before == {"o1": 1, "o2": 2}

    spark.createDataFrame(late, ORDER_REVIEWS.schema).coalesce(1).write.parquet(f"{src}/b1")
    S.start(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = S.current_selection(spark, out)
    batch = R.select_order_reviews(spark.createDataFrame(first + late, ORDER_REVIEWS.schema))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    got = {r["order_id"]: (r["review_row_id"], r["selection_basis"], r["review_record_count"]) for r in streamed.collect()}
    assert got == {"o1": (4, "latest_answer_timestamp", 2), "o2": (5, "review_id_tiebreaker", 2), "o3": (6, "latest_creation_date", 2)}


def test_replayed_batch_is_idempotent(spark, tmp_path):
    d = dt.datetime
    batch = spark.createDataFrame(rows([(1, "a", "o1", 5, d(2018, 1, 1), d(2018, 1, 2))]), ORDER_REVIEWS.schema)
    out = str(tmp_path / "out")
    S.apply_batch(spark, batch, 0, out)
    S.apply_batch(spark, batch, 1, out)
    S.apply_batch(spark, batch, 1, out)  # the same batch id replayed after a stop
    r = S.current_selection(spark, out).first()
    assert r["review_record_count"] == 2
