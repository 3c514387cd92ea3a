"""Order-level derived columns: delay, bands, date anomalies, eligibility, purchase period, transit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.common import flag

PURCHASE = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
ACTUAL = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

DELIVERED = "delivered"

# Sparse first and last months of the purchase span, kept out of trend comparisons.
BOUNDARY_MONTHS = ("2016-09", "2016-12", "2018-09", "2018-10")

# Delay bands in severity order; upper bounds (days) of the slight and moderate bands are 3 and 7.
DELAY_BANDS = ("on_time_or_early", "slight_delay", "moderate_delay", "severe_delay")
NOT_APPLICABLE = "not_applicable"

# Timestamp order rules: (name, earlier-by-rule column, later-by-rule column).
# A rule is broken when the second column is strictly before the first.
DATE_RULES = (
    ("approved_before_purchase", PURCHASE, APPROVED),
    ("carrier_before_purchase", PURCHASE, CARRIER),
    ("actual_before_purchase", PURCHASE, ACTUAL),
    ("estimated_before_purchase", PURCHASE, ESTIMATED),
    ("carrier_before_approved", APPROVED, CARRIER),
    ("actual_before_carrier", CARRIER, ACTUAL),
)

DELIVERY_REASONS = (
    "not_delivered",
    "missing_both_delivery_dates",
    "missing_actual_delivery_date",
    "missing_estimated_delivery_date",
    "eligible",
)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def delay_days() -> Column:
    """Calendar days from the estimated to the actual delivery date (int); NULL if either is NULL."""
    return F.datediff(F.to_date(F.col(ACTUAL)), F.to_date(F.col(ESTIMATED)))


def delay_hours_raw() -> Column:
    return F.round(seconds_between(ESTIMATED, ACTUAL).cast("double") / 3600.0, 4)


def fractional_delay_days() -> Column:
    return seconds_between(ESTIMATED, ACTUAL).cast("double") / 86400.0


def delay_category(days: Column) -> Column:
    return (
        F.when(days.isNull(), F.lit(NOT_APPLICABLE))
        .when(days <= 0, F.lit("on_time_or_early"))
        .when(days <= 3, F.lit("slight_delay"))
        .when(days <= 7, F.lit("moderate_delay"))
        .otherwise(F.lit("severe_delay"))
    )


def severity_rank(category: Column) -> Column:
    return F.array_position(F.array(*[F.lit(b) for b in DELAY_BANDS]), category).cast("int")


def is_delayed(days: Column) -> Column:
    return F.when(days > 0, F.lit(1)).when(days <= 0, F.lit(0)).cast("int")


def rule_broken(first: str, second: str) -> Column:
    """1 when ``second`` is strictly before ``first``; NULL operands never break a rule."""
    return flag(F.col(second) < F.col(first))


def has_date_anomaly() -> Column:
    return F.greatest(*[rule_broken(a, b) for _, a, b in DATE_RULES]).cast("int")


def is_delivered() -> Column:
    return F.coalesce(F.col("order_status") == F.lit(DELIVERED), F.lit(False))


def is_delivery_eligible() -> Column:
    return is_delivered() & F.col(ACTUAL).isNotNull() & F.col(ESTIMATED).isNotNull()


def delivery_eligibility_reason() -> Column:
    a, e = F.col(ACTUAL), F.col(ESTIMATED)
    return (
        F.when(~is_delivered(), F.lit("not_delivered"))
        .when(a.isNull() & e.isNull(), F.lit("missing_both_delivery_dates"))
        .when(a.isNull(), F.lit("missing_actual_delivery_date"))
        .when(e.isNull(), F.lit("missing_estimated_delivery_date"))
        .otherwise(F.lit("eligible"))
    )


def purchase_month() -> Column:
    return F.date_format(F.col(PURCHASE), "yyyy-MM")


def month_of(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def is_boundary_month(month: Column, boundary=BOUNDARY_MONTHS) -> Column:
    return month.isin(*boundary)


def is_primary_month(month: Column, boundary=BOUNDARY_MONTHS) -> Column:
    return F.when(month.isNull(), F.lit(None).cast("int")).when(month.isin(*boundary), F.lit(0)).otherwise(F.lit(1))


def is_transit_eligible() -> Column:
    return is_delivery_eligible() & F.col(CARRIER).isNotNull() & (F.col(ACTUAL) >= F.col(CARRIER))


def transit_days_raw() -> Column:
    return seconds_between(CARRIER, ACTUAL).cast("double") / 86400.0


def transit_days() -> Column:
    """Carrier-to-customer days rounded to 4 decimals for transit-eligible orders, else NULL."""
    return F.when(is_transit_eligible(), F.round(transit_days_raw(), 4))


def is_late_timestamp() -> Column:
    """Late by timestamps: actual after estimated, only for delivered orders with both; else NULL."""
    a, e = F.col(ACTUAL), F.col(ESTIMATED)
    return F.when(is_delivered() & a.isNotNull() & e.isNotNull(), a > e)


def delivery_days_since_purchase() -> Column:
    """Fractional days from purchase to customer delivery, for delivered orders with that date."""
    return F.when(is_delivered() & F.col(ACTUAL).isNotNull(), seconds_between(PURCHASE, ACTUAL).cast("double") / 86400.0)


def with_order_features(orders):
    """Add the delay, band, anomaly, eligibility and purchase-period columns to an order table."""
    d = delay_days()
    return (
        orders.withColumn("delay_days", d)
        .withColumn("delay_hours_raw", delay_hours_raw())
        .withColumn("delay_category", delay_category(F.col("delay_days")))
        .withColumn("is_delayed", is_delayed(F.col("delay_days")))
        .withColumn("has_date_anomaly", has_date_anomaly())
        .withColumn("is_delivered_order", flag(is_delivered()))
        .withColumn("is_delivery_eligible", flag(is_delivery_eligible()))
        .withColumn("delivery_eligibility_reason", delivery_eligibility_reason())
        .withColumn("purchase_month", purchase_month())
        .withColumn("is_primary_month", is_primary_month(F.col("purchase_month")))
    )
