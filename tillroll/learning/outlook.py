"""Customer churn and spend prediction for the 90 days from a cutoff.

Both models are trained on customer snapshots taken one, two and three periods before the cutoff,
each labelled with the outcome of the following period.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.customers import filter_customer_orders
from tillroll.functions.money import cents_sum
from tillroll.storage.scratch import materialize

PERIOD_DAYS = 90

_TRAINING_PERIODS = 3
# Time constants, in days, of the exponentially decayed order counts.
_LOOKBACK_DAYS = (30, 90, 270)


def predict_churn(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict each existing customer's `churn_probability` (no orders in the next period)."""
    churn_label = (F.col("next_orders") == 0).cast("double")
    predictions = _fit_and_predict(
        orders, cutoff, churn_label, "binomial", without_examples=0.5
    )
    return predictions.withColumnRenamed("prediction", "churn_probability")


def predict_spend(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each existing customer's `predicted_spend` for the next period.

    The model is fitted on log spend, so it predicts a typical amount rather than the mean. Summing
    the predictions underestimates revenue, much of which comes from a few high spenders.
    """
    predictions = _fit_and_predict(
        orders, cutoff, F.log1p("next_spend"), "gaussian", without_examples=0.0
    )
    dollars = F.expm1(F.greatest("prediction", F.lit(0.0)))
    return predictions.select("customer_id", dollars.alias("predicted_spend"))


def outcomes(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return actual churn and spend for the period from the cutoff, plus prior-period spend."""
    period = F.floor(F.datediff("order_date", F.lit(cutoff)) / PERIOD_DAYS)
    return (
        filter_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            (F.count_if(period == 0) == 0).alias("churned"),
            _spend_where(period == -1).alias("previous_spend"),
            _spend_where(period == 0).alias("actual_spend"),
        )
    )


def _fit_and_predict(
    orders: DataFrame, cutoff: date, label: Column, family: str, without_examples: float
) -> DataFrame:
    features = _build_features()
    snapshots = _build_snapshots(orders, cutoff).withColumns(
        {**features, "label": label}
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(snapshots)
    train_df = examples.filter("periods_back > 0")
    scoring_df = examples.filter("periods_back = 0")

    train_count, mean, variance = train_df.agg(
        F.count("*"), F.avg("label"), F.var_pop("label")
    ).first()
    if not variance:
        # Predict a constant when the training set is empty or all labels are identical.
        fallback = F.lit(mean if train_count else without_examples)
        return scoring_df.select("customer_id", fallback.alias("prediction"))
    # The IRLS solver needs only a few passes over the data; gradient descent would need dozens.
    regression = GeneralizedLinearRegression(
        family=family, regParam=1 / train_count, tol=1e-3
    )
    return (
        regression.fit(train_df)
        .transform(scoring_df)
        .select("customer_id", "prediction")
    )


def _build_snapshots(orders: DataFrame, cutoff: date) -> DataFrame:
    """Snapshot each customer at the cutoff and at earlier periods, with next-period outcomes."""
    # Daily aggregation bounds the rows per customer, so it is safe to repartition by customer
    # before exploding the rows for each snapshot.
    daily_totals = (
        filter_customer_orders(orders)
        .filter(F.col("order_date") < cutoff)
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("*").alias("count"),
            F.sum(F.col("order_total_cents") / 100).alias("dollars"),
        )
        .repartition("customer_id")
    )
    periods_back = F.explode(F.sequence(F.lit(0), F.lit(_TRAINING_PERIODS)))
    days_before = (
        F.datediff(F.lit(cutoff), "order_date") - F.col("periods_back") * PERIOD_DAYS
    )
    age_days = F.when(days_before > 0, days_before)
    in_next_period = days_before.between(1 - PERIOD_DAYS, 0)

    def clamped_sum(condition: Column, column_name: str) -> Column:
        return F.greatest(F.sum(F.when(condition, F.col(column_name))), F.lit(0))

    def decayed_count(decay_days: int) -> Column:
        return F.sum(F.col("count") * F.exp(-age_days / decay_days)).alias(
            f"orders_{decay_days}d"
        )

    return materialize(
        daily_totals.withColumn("periods_back", periods_back)
        .groupBy("customer_id", "periods_back")
        .agg(
            F.min(age_days).alias("recency"),
            F.max(age_days).alias("tenure"),
            clamped_sum(days_before > 0, "count").alias("orders"),
            clamped_sum(days_before > 0, "dollars").alias("spend"),
            *map(decayed_count, _LOOKBACK_DAYS),
            clamped_sum(in_next_period, "count").alias("next_orders"),
            clamped_sum(in_next_period, "dollars").alias("next_spend"),
        )
        .filter(F.col("orders") > 0)
    )


def _build_features() -> dict[str, Column]:
    order_rate = F.col("orders") / (F.col("tenure") - F.col("recency") + PERIOD_DAYS)
    log_avg_order_value = F.log1p(F.col("spend") / F.col("orders"))
    count_columns = [
        "recency",
        "tenure",
        "orders",
        *[f"orders_{days}d" for days in _LOOKBACK_DAYS],
    ]
    return {
        **{f"log_{name}": F.log1p(name) for name in count_columns},
        "log_pace": F.ln(order_rate),
        # Scale recency by order rate, as inactivity is a stronger signal for frequent customers.
        "log_missed_orders": F.log1p(order_rate * F.col("recency")),
        "log_ticket": log_avg_order_value,
        "ticket_if_active": log_avg_order_value * F.log1p("orders_90d"),
    }


def _spend_where(condition: Column) -> Column:
    """Sum the totals of orders matching `condition`, in dollars, with a lower bound of zero."""
    return F.greatest(
        cents_sum(F.when(condition, F.col("order_total_cents"))), F.lit(0)
    )
