"""Customer acquisition, retention and churn over time.

Orders are first aggregated to one row per customer and day or month, so window partition size is
bounded by the date range, even for a hot key such as the walk-in account.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.analytics.customers import filter_customer_orders
from tillroll.functions.dates import month_number, month_of
from tillroll.functions.money import cents_sum, dollar_sum_or_zero, ratio


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention and spend by acquisition cohort and months since first order."""
    month_offset = month_number("order_month") - month_number("cohort_month")
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    cohort_size = F.first("active_customers").over(cohort_window)
    return (
        filter_customer_orders(orders)
        .groupBy("customer_id", month_of("order_date").alias("order_month"))
        .agg(cents_sum("order_total_cents").alias("spend"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            F.count("*").alias("active_customers"),
            dollar_sum_or_zero("spend").alias("spend"),
        )
        .select(
            "cohort_month",
            "month_offset",
            cohort_size.alias("cohort_size"),
            "active_customers",
            ratio("active_customers", cohort_size).alias("retention"),
            "spend",
            ratio(F.sum("spend").over(cohort_window), cohort_size).alias(
                "value_per_customer"
            ),
        )
    )


def estimate_reorder_curves(timed_orders: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier probability of reordering within `wait_days`, by first store.

    Customers with a single order are right-censored at the last date in the data. They count as
    `at_risk` up to that date and do not contribute to longer durations.
    """
    orders = filter_customer_orders(timed_orders).filter(F.col("order_id").isNotNull())
    earliest_record = F.min(
        F.struct("ordered_at", F.isnull("location_id"), "location_id", "order_date")
    )
    order_date = F.col("start.order_date")
    second_order_date = F.max(F.when(F.col("place") == 2, order_date))
    customer_window = Window.partitionBy("customer_id").orderBy("start")
    customers = (
        orders.groupBy("customer_id", "order_id")
        .agg(earliest_record.alias("start"))
        # Spark also applies this rank filter before the shuffle, limiting skew from hot customers.
        .withColumn("place", F.row_number().over(customer_window))
        .filter("place <= 2")
        .groupBy("customer_id")
        .agg(F.min("start").alias("start"), second_order_date.alias("second_day"))
    )
    censor_date = orders.agg(F.max("order_date")).scalar()
    duration_window = Window.partitionBy("location_id").orderBy("wait_days")
    at_risk_window = duration_window.orderBy(F.desc("wait_days"))
    survival_probability = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        duration_window
    )
    return (
        customers.withColumn(
            "wait_days", F.datediff(F.coalesce("second_day", censor_date), order_date)
        )
        .groupBy("start.location_id", "wait_days")
        .agg(F.count("*").alias("customers"), F.count("second_day").alias("returned"))
        .withColumn("at_risk", F.sum("customers").over(at_risk_window))
        .select(
            "location_id",
            "wait_days",
            "at_risk",
            "returned",
            (F.col("customers") - F.col("returned")).alias("still_new"),
            (1 - survival_probability).alias("return_probability"),
        )
    )


def count_lifecycle_stages(orders: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers for every month in the date range."""
    activity = filter_customer_orders(orders).select(
        "customer_id", month_of("order_date").alias("order_month")
    )
    window = Window.partitionBy("customer_id").orderBy("order_month")
    prev_active = F.lag("order_month").over(window)
    next_active = F.lead("order_month").over(window)
    next_month = F.add_months("order_month", 1)
    active_state = (
        F.when(prev_active.isNull(), "new")
        .when(prev_active == F.add_months("order_month", -1), "retained")
        .otherwise("reactivated")
    )
    lapsed_state = F.when(~next_active.eqNullSafe(next_month), "lapsed")
    state_counts = [
        F.count_if(F.col("state") == state).alias(f"{state}_customers")
        for state in ("new", "retained", "reactivated", "lapsed")
    ]
    monthly_counts = (
        activity.distinct()
        .select(
            F.create_map("order_month", active_state, next_month, lapsed_state).alias(
                "states"
            )
        )
        .select(F.explode("states").alias("order_month", "state"))
        .groupBy("order_month")
        .agg(*state_counts)
    )
    return _fill_date_gaps(
        monthly_counts, activity, "order_month", F.expr("INTERVAL 1 MONTH")
    )


def count_active_customers(
    orders: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct customer counts for every day over each trailing window.

    On any date, only a customer's latest visit is counted. Visits with the same date and gap to
    the next visit cover the same dates, so they are aggregated before being exploded to daily rows.
    """
    activity = filter_customer_orders(orders).select("customer_id", "order_date")
    next_visit = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    days_as_latest = F.least(
        F.datediff(next_visit, "order_date"), F.lit(max(window_days))
    )
    active_counts = [
        F.sum(F.when(F.col("age") < days, F.col("count"))).alias(f"active_{days}d")
        for days in window_days
    ]
    daily_counts = (
        activity.distinct()
        .withColumn("days_as_latest", days_as_latest)
        .groupBy("order_date", "days_as_latest")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_as_latest") - 1)))
        .groupBy(F.date_add("order_date", F.col("age")).alias("order_date"))
        .agg(*active_counts)
    )
    return _fill_date_gaps(
        daily_counts, activity, "order_date", F.expr("INTERVAL 1 DAY")
    )


def _fill_date_gaps(
    counts: DataFrame, activity: DataFrame, date_col: str, step: Column
) -> DataFrame:
    """Join `counts` to a date spine covering `activity`, filling missing periods with zero."""
    date_spine = activity.agg(
        F.sequence(F.min(date_col), F.max(date_col), step).alias("dates")
    )
    return (
        date_spine.select(F.explode("dates").alias(date_col))
        .join(counts, date_col, "left")
        .fillna(0)
    )
