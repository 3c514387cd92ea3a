"""Review score expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORES = (1, 2, 3, 4, 5)


def is_valid_score(score: Column) -> Column:
    """A valid score is an integer 1..5; NULL is not valid."""
    return F.coalesce(score.between(1, 5), F.lit(False))


def score_band(score: Column) -> Column:
    return (
        F.when(score.between(1, 2), F.lit("low"))
        .when(score == 3, F.lit("neutral"))
        .when(score.between(4, 5), F.lit("high"))
    )


def is_low(score: Column) -> Column:
    return F.coalesce(score.between(1, 2), F.lit(False))


def is_high(score: Column) -> Column:
    return F.coalesce(score.between(4, 5), F.lit(False))
