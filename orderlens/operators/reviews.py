"""Review selection and audit: one latest valid review per order, with the basis of the choice.

The ranking is answer time, creation date, review_id, review_row_id, each descending with NULL last.
Instead of a window with a sort per partition, the choice is made with three nested hash aggregates
keyed by (order, answer, creation) -> (order, answer) -> order, each taking ``max(struct(...))``:
Spark orders a NULL struct field below any value, so ``max`` is exactly "descending, NULL last".
The nested levels also yield the tie counts that decide the selection basis. Each level combines
its rows map-side before its own shuffle, and the first two levels are keyed finer than the order,
so an order with a very large share of all reviews is reduced across many tasks instead of being
sorted whole by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.common import flag
from orderlens.functions.reviews import is_valid_score, score_band
from orderlens.operators.relational import merge_single_rows

ANSWER = "review_answer_timestamp"
CREATION = "review_creation_date"


def _score_bit():
    """One bit per score value, so distinct scores merge with ``bit_or`` and count with ``bit_count``."""
    return F.expr("shiftleft(1, review_score)")


def review_state(reviews: DataFrame) -> DataFrame:
    """Per order: a mergeable summary of its review rows.

    Columns: order_id, total_reviews, valid_reviews, mn, mx (valid score range), mask (bit per valid
    score), missing_answer (1 if a row lacks an answer time) and ``best``: the top answer time with
    its count of valid reviews, holding the top creation date within it with its count, holding the
    top (review_id, review_row_id, review_score). Two summaries of disjoint row sets merge exactly
    (see ``merge_review_states``), which is what lets a stream keep selections current."""
    r = reviews.select(
        "order_id",
        ANSWER,
        CREATION,
        "review_id",
        "review_row_id",
        "review_score",
        is_valid_score(F.col("review_score")).alias("_valid"),
    )

    valid_score = F.when(F.col("_valid"), F.col("review_score"))
    lvl1 = r.groupBy("order_id", ANSWER, CREATION).agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(F.col("_valid")).alias("n_valid"),
        F.max(F.when(F.col("_valid"), F.struct("review_id", "review_row_id", "review_score"))).alias("best"),
        F.min(valid_score).alias("mn"),
        F.max(valid_score).alias("mx"),
        F.bit_or(F.when(F.col("_valid"), _score_bit())).alias("mask"),
    )
    lvl2 = lvl1.groupBy("order_id", ANSWER).agg(
        F.sum("n_all").alias("n_all"),
        F.sum("n_valid").alias("n_valid"),
        F.max(F.when(F.col("n_valid") > 0, F.struct(F.col(CREATION).alias("creation"), F.col("n_valid").alias("ties"), "best"))).alias("best"),
        F.min("mn").alias("mn"),
        F.max("mx").alias("mx"),
        F.bit_or("mask").alias("mask"),
    )
    return lvl2.groupBy("order_id").agg(
        F.sum("n_all").cast("bigint").alias("total_reviews"),
        F.sum("n_valid").cast("bigint").alias("valid_reviews"),
        F.max(F.when(F.col("n_valid") > 0, F.struct(F.col(ANSWER).alias("answer"), F.col("n_valid").alias("ties"), "best"))).alias("best"),
        F.min("mn").alias("mn"),
        F.max("mx").alias("mx"),
        F.bit_or("mask").alias("mask"),
        F.max(F.col(ANSWER).isNull().cast("int")).alias("missing_answer"),
    )


def _merge_best(a, b):
    """Combine two ``best`` summaries: the larger answer time wins; equal answer times add their
    counts and compare creation dates the same way one level down."""
    same_answer = a["answer"].eqNullSafe(b["answer"])
    ai, bi = a["best"], b["best"]
    same_creation = ai["creation"].eqNullSafe(bi["creation"])
    inner_equal = F.struct(
        ai["creation"].alias("creation"), (ai["ties"] + bi["ties"]).alias("ties"), F.greatest(ai["best"], bi["best"]).alias("best")
    )
    inner = F.when(same_creation, inner_equal).otherwise(F.greatest(ai, bi))
    merged_same = F.struct(a["answer"].alias("answer"), (a["ties"] + b["ties"]).alias("ties"), inner.alias("best"))
    return F.when(a.isNull(), b).when(b.isNull(), a).when(same_answer, merged_same).otherwise(F.greatest(a, b))


def merge_review_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Exact merge of two review summaries keyed by order_id (full outer join on the key)."""
    o = old.select("order_id", *[F.col(c).alias(f"o_{c}") for c in old.columns if c != "order_id"])
    n = new.select("order_id", *[F.col(c).alias(f"n_{c}") for c in new.columns if c != "order_id"])
    j = o.join(n, "order_id", "full_outer")

    def add(c):
        return (F.coalesce(F.col(f"o_{c}"), F.lit(0)) + F.coalesce(F.col(f"n_{c}"), F.lit(0))).cast("bigint").alias(c)

    return j.select(
        "order_id",
        add("total_reviews"),
        add("valid_reviews"),
        _merge_best(F.col("o_best"), F.col("n_best")).alias("best"),
        F.least(F.col("o_mn"), F.col("n_mn")).alias("mn"),
        F.greatest(F.col("o_mx"), F.col("n_mx")).alias("mx"),
        (F.coalesce(F.col("o_mask"), F.lit(0)).bitwiseOR(F.coalesce(F.col("n_mask"), F.lit(0)))).alias("mask"),
        F.greatest(F.col("o_missing_answer"), F.col("n_missing_answer")).alias("missing_answer"),
    )


def finalize_review_state(state: DataFrame) -> DataFrame:
    """Turn a review summary into the per-order statistics and the selected review."""
    b = F.col("best")
    return state.select(
        "order_id",
        "total_reviews",
        "valid_reviews",
        (F.col("total_reviews") - F.col("valid_reviews")).cast("bigint").alias("invalid_reviews"),
        F.when(F.col("valid_reviews") > 0, F.bit_count(F.coalesce(F.col("mask"), F.lit(0))).cast("bigint")).alias("distinct_valid_scores"),
        F.col("mn").cast("int").alias("min_valid_score"),
        F.col("mx").cast("int").alias("max_valid_score"),
        F.col("missing_answer").cast("int").alias("has_missing_answer_time"),
        b["best"]["best"]["review_row_id"].alias("sel_review_row_id"),
        b["best"]["best"]["review_id"].alias("sel_review_id"),
        b["best"]["best"]["review_score"].cast("int").alias("sel_score"),
        b["answer"].alias("sel_answer"),
        b["best"]["creation"].alias("sel_creation"),
        b["ties"].cast("bigint").alias("answer_ties"),
        b["best"]["ties"].cast("bigint").alias("answer_creation_ties"),
    )


def review_order_stats(reviews: DataFrame) -> DataFrame:
    """Per order with any review row: counts, score spread and the selected (latest valid) review.

    Columns: order_id, total_reviews, valid_reviews, invalid_reviews, distinct_valid_scores,
    min_valid_score, max_valid_score, has_missing_answer_time, sel_review_row_id, sel_review_id,
    sel_score, sel_answer, sel_creation, answer_ties, answer_creation_ties.
    """
    return finalize_review_state(review_state(reviews))


def selection_basis(stats: DataFrame) -> DataFrame:
    """Add ``selection_basis``: single_review, latest_answer_timestamp, latest_creation_date,
    review_id_tiebreaker, or no_valid_score when the order has no valid review."""
    basis = (
        F.when(F.col("valid_reviews") == 0, F.lit("no_valid_score"))
        .when(F.col("total_reviews") == 1, F.lit("single_review"))
        .when(F.col("sel_answer").isNotNull() & (F.col("answer_ties") == 1), F.lit("latest_answer_timestamp"))
        .when(F.col("answer_creation_ties") == 1, F.lit("latest_creation_date"))
        .otherwise(F.lit("review_id_tiebreaker"))
    )
    return stats.withColumn("selection_basis", basis)


def select_order_reviews(reviews: DataFrame) -> DataFrame:
    """One row per order with a valid review: the chosen review and audit counts."""
    return selection_from_stats(review_order_stats(reviews))


def selection_from_stats(stats: DataFrame) -> DataFrame:
    s = selection_basis(stats).filter(F.col("valid_reviews") > 0)
    return s.select(
        "order_id",
        F.col("sel_review_row_id").alias("review_row_id"),
        F.col("sel_review_id").alias("review_id"),
        F.col("sel_score").alias("review_score"),
        "selection_basis",
        F.col("total_reviews").alias("review_record_count"),
        F.col("valid_reviews").alias("valid_review_count"),
        "min_valid_score",
        flag(F.col("min_valid_score") != F.col("max_valid_score")).alias("has_conflicting_scores"),
        F.col("sel_answer").alias("review_answer_timestamp"),
        F.col("sel_creation").alias("review_creation_date"),
        F.col("total_reviews").alias("total_reviews"),
    )


def review_audit(reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: counts, valid spread, latest and minimum score bands."""
    s = selection_basis(review_order_stats(reviews))
    return s.select(
        "order_id",
        "total_reviews",
        "valid_reviews",
        "invalid_reviews",
        "distinct_valid_scores",
        "min_valid_score",
        "max_valid_score",
        F.col("sel_score").alias("latest_score"),
        score_band(F.col("sel_score")).alias("latest_band"),
        score_band(F.col("min_valid_score")).alias("min_band"),
        "selection_basis",
        "has_missing_answer_time",
    )


def unresolved_ties(reviews: DataFrame) -> DataFrame:
    """Valid reviews sharing order, both times and review_id yet differing in score.

    Grouping keys treat NULL as a value, so NULL times form their own groups."""
    v = reviews.filter(is_valid_score(F.col("review_score")))
    return (
        v.groupBy("order_id", ANSWER, CREATION, "review_id")
        .agg(
            F.count(F.lit(1)).alias("review_rows"),
            F.bit_count(F.bit_or(_score_bit())).cast("bigint").alias("distinct_scores"),
        )
        .filter(F.col("distinct_scores") > 1)
    )


def order_review_means(reviews: DataFrame) -> DataFrame:
    """Per order: mean of non-NULL scores over all review rows (invalid values included) and rows."""
    return reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("review_score_mean"),
        F.count(F.lit(1)).alias("review_count"),
    )


def valid_review_orders(reviews: DataFrame) -> DataFrame:
    """Distinct order ids holding at least one valid review."""
    return reviews.filter(is_valid_score(F.col("review_score"))).select("order_id").distinct()


def selection_summary(stats_with_basis: DataFrame) -> DataFrame:
    """Long-form distributions of basis, latest and minimum score, and latest/minimum disagreement.

    Input: selection_basis(review_order_stats(...)) restricted to orders with a valid review."""
    s = stats_with_basis
    basis = s.groupBy(F.lit("basis").alias("section"), F.col("selection_basis").alias("value")).agg(F.count(F.lit(1)).alias("orders"))
    latest = s.groupBy(F.lit("latest_score").alias("section"), F.col("sel_score").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("orders"))
    minimum = s.groupBy(F.lit("min_score").alias("section"), F.col("min_valid_score").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("orders"))
    totals = s.agg(
        F.count_if(F.col("sel_score") != F.col("min_valid_score")).alias("score"),
        F.count_if(score_band(F.col("sel_score")) != score_band(F.col("min_valid_score"))).alias("band"),
        F.count(F.lit(1)).alias("orders_with_valid_review"),
    )
    differs = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("differs").alias("section"), F.lit("score").alias("value"), F.col("score").alias("orders")),
                F.struct(F.lit("differs").alias("section"), F.lit("band").alias("value"), F.col("band").alias("orders")),
                F.struct(F.lit("population").alias("section"), F.lit("orders_with_valid_review").alias("value"), F.col("orders_with_valid_review").alias("orders")),
            )
        ).alias("r")
    ).select("r.*")
    return basis.unionByName(latest).unionByName(minimum).unionByName(differs)


def selection_integrity(selected: DataFrame, reviews: DataFrame) -> DataFrame:
    """Checks of a review selection against the raw reviews; a correct selection gives
    0, 0, 0 and matching coverage."""
    per = selected.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    raw_keys = reviews.select("order_id", "review_row_id", "review_score")
    missing = selected.select("order_id", "review_row_id", "review_score").join(
        raw_keys, ["order_id", "review_row_id", "review_score"], "left_anti"
    )
    a = selected.agg(
        F.count(F.lit(1)).alias("selected_rows"),
        F.count_if(~is_valid_score(F.col("review_score"))).alias("invalid_selected_scores"),
    )
    b = per.agg(F.count_if(F.col("n") > 1).alias("orders_selected_twice"), F.count(F.lit(1)).alias("_sel_orders"))
    c = missing.agg(F.count(F.lit(1)).alias("selections_missing_from_raw"))
    d = valid_review_orders(reviews).agg(F.count(F.lit(1)).alias("orders_with_valid_review"))
    out = merge_single_rows(a, b, c, d)
    return out.withColumn("coverage_matches", F.col("_sel_orders") == F.col("orders_with_valid_review")).drop("_sel_orders")
