"""Tests for the ML jobs: holdout accuracy, recovery of synthetic patterns, and data leakage."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.shops import read_rows, collect_sorted_tuples
from tests.sql_check import run_sql
from tillroll.learning import queries, tastes
from tillroll.operators.frames import create_small_dataframe

CUTOFF = datetime(2024, 10, 1)


@pytest.fixture(scope="module")
def large_shop(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(params=["messy", "large"])
def source(request, messy_shop, large_shop):
    return messy_shop if request.param == "messy" else large_shop


def to_pandas(df):
    return df.toArrow().to_pandas()


def fetch_sql_rows(source, statement):
    return sorted(tuple(row.values()) for row in run_sql(source, statement).to_pylist())


def get_purchased_products(source, condition="true"):
    skus_by_customer = defaultdict(set)
    for customer, sku in fetch_sql_rows(
        source,
        f"""SELECT DISTINCT customer, sku FROM raw_orders o JOIN raw_items ON order_id = o.id
            WHERE customer IS NOT NULL AND sku IS NOT NULL AND {condition}""",
    ):
        skus_by_customer[customer].add(sku)
    return skus_by_customer


def test_churn_meets_auc_and_brier_thresholds_on_holdout_quarter(spark, large_shop):
    scores = to_pandas(queries.churn_scores(spark, large_shop))
    churned = scores.churned
    probability = scores.churn_probability
    mean_rank = probability.rank()[churned].mean()
    assert (mean_rank - (churned.sum() + 1) / 2) / (~churned).sum() >= 0.85
    assert ((probability - churned) ** 2).mean() <= 0.75 * churned.var(ddof=0)


def test_predicted_spend_beats_previous_quarter_baseline(spark, large_shop):
    spend = to_pandas(queries.future_customer_spend(spark, large_shop)).drop(
        columns="customer_id"
    )
    log_spend = np.log1p(spend.astype(float))
    msle = log_spend.sub(log_spend.actual_spend, axis=0).pow(2).mean()
    assert msle.predicted_spend <= 0.9 * msle.previous_spend


def test_labels_are_exact_and_predictions_in_range_on_messy_data(spark, messy_shop):
    expected = fetch_sql_rows(
        messy_shop,
        """SELECT customer, count(*) FILTER (ahead BETWEEN 0 AND 89) = 0,
                  greatest(sum(order_total * 0.01) FILTER (ahead BETWEEN -90 AND -1), 0),
                  greatest(sum(order_total * 0.01) FILTER (ahead BETWEEN 0 AND 89), 0)
           FROM (SELECT *, ordered_at::DATE - DATE '2024-10-01' AS ahead FROM raw_orders)
           WHERE customer IS NOT NULL GROUP BY customer HAVING min(ahead) < 0""",
    )
    joined_df = queries.churn_scores(spark, messy_shop).join(
        queries.future_customer_spend(spark, messy_shop), "customer_id"
    )
    assert (
        collect_sorted_tuples(
            joined_df, "customer_id", "churned", "previous_spend", "actual_spend"
        )
        == expected
    )
    for probability, spend in collect_sorted_tuples(
        joined_df, "churn_probability", "predicted_spend"
    ):
        assert 0 <= probability <= 1
        assert 0 <= spend < float("inf")


def test_forecast_beats_seasonal_naive_baseline(spark, large_shop):
    forecast = to_pandas(queries.store_demand_forecast(spark, large_shop))
    mse = (
        forecast[["predicted_orders", "naive_orders"]]
        .sub(forecast.actual_orders, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.predicted_orders <= 0.85 * mse.naive_orders


def test_forecast_is_exact_for_stable_weekly_seasonality(spark, make_shop):
    days = [datetime(2024, 9, 1) + timedelta(n) for n in range(122)]
    seasonal_orders = [
        {"store_id": "s", "ordered_at": day}
        for day in days
        for _ in range(day.weekday())
    ]
    edge_cases = [
        {"store_id": "s"},
        {"ordered_at": days[0]},
        {"store_id": "new", "ordered_at": days[-1]},
    ]
    forecast = to_pandas(
        queries.store_demand_forecast(
            spark, make_shop(raw_orders=seasonal_orders + edge_cases)
        )
    )
    assert sorted(forecast.forecast_date) == [day.date() for day in days[-28:]]
    expected = [day.weekday() for day in forecast.forecast_date]
    assert list(forecast.actual_orders) == list(forecast.naive_orders) == expected
    assert list(forecast.predicted_orders) == pytest.approx(expected)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, source
):
    in_catalog = "sku IN (SELECT sku FROM raw_products)"
    train = get_purchased_products(source, f"{in_catalog} AND ordered_at < '{CUTOFF}'")
    holdout = get_purchased_products(
        source, f"{in_catalog} AND ordered_at >= '{CUTOFF}'"
    )
    buyer_counts = Counter(sku for skus in train.values() for sku in skus)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    recommendations = defaultdict(dict)
    for customer, rank, sku in queries.product_recommendations(spark, source).collect():
        recommendations[customer][rank] = sku

    assert set(recommendations) <= set(train)
    hits = baseline_hits = 0
    for customer, purchased_skus in train.items():
        candidates = [sku for sku in best_sellers if sku not in purchased_skus]
        recommended_skus = set(recommendations[customer].values())
        assert sorted(recommendations[customer]) == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert len(recommended_skus.intersection(candidates)) == len(candidates[:10])
        hits += len(holdout[customer] & recommended_skus)
        baseline_hits += len(holdout[customer].intersection(candidates[:10]))
    if len(train) >= 5_000:
        assert hits >= 1.1 * baseline_hits


@pytest.mark.parametrize(
    ("job", "cutoff", "keys", "prediction"),
    [
        (queries.churn_scores, CUTOFF, ["customer_id"], "churn_probability"),
        (queries.future_customer_spend, CUTOFF, ["customer_id"], "predicted_spend"),
        (
            queries.product_recommendations,
            CUTOFF,
            ["customer_id", "product_id"],
            "pick_rank",
        ),
        (
            queries.store_demand_forecast,
            datetime(2024, 12, 4),
            ["location_id", "forecast_date"],
            "predicted_orders",
        ),
    ],
)
def test_future_orders_do_not_leak_into_predictions(
    spark, sample_data, make_shop, job, cutoff, keys, prediction
):
    full_source = str(sample_data / "sf0.01")
    tables = {
        name: read_rows(full_source, name) for name in ("raw_items", "raw_products")
    }
    orders = [
        o
        for o in read_rows(full_source, "raw_orders")
        if (o["ordered_at"] or cutoff) < cutoff
    ]
    with_future, without_future = (
        {
            row[:-1]: row[-1]
            for row in collect_sorted_tuples(job(spark, shop), *keys, prediction)
        }
        for shop in (full_source, make_shop(raw_orders=orders, **tables))
    )
    assert with_future == pytest.approx(without_future)


def test_five_segments_explain_two_thirds_of_variance(spark, source):
    customers = to_pandas(queries.customer_segments(spark, source))
    log_rfm = np.log1p(
        customers[["recency_days", "frequency", "spend"]].astype(float).clip(lower=0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    assert list(centroids.sort_values("spend").index) == [0, 1, 2, 3, 4]
    residuals = features.to_numpy() - centroids.loc[customers.segment].to_numpy()
    assert (residuals**2).sum() <= 0.33 * (features.to_numpy() ** 2).sum()


def test_identical_customers_share_one_segment(spark, make_shop):
    orders = [
        {"customer": name, "ordered_at": CUTOFF, "order_total": 500} for name in "abc"
    ]
    segments_df = queries.customer_segments(spark, make_shop(raw_orders=orders))
    assert collect_sorted_tuples(segments_df, "segment") == [(0,)] * 3


def test_similar_customers_approximate_exact_nearest_neighbours(spark, source):
    sku_sets = {
        name: skus
        for name, skus in get_purchased_products(source).items()
        if len(skus) >= 10
    }
    all_skus = sorted(set().union(*sku_sets.values()))
    purchase_matrix = np.array(
        [[sku in skus for sku in all_skus] for skus in sku_sets.values()], float
    )
    intersections = purchase_matrix @ purchase_matrix.T
    sizes = purchase_matrix.sum(axis=1)
    jaccard = intersections / (sizes[:, None] + sizes - intersections) - np.eye(
        len(sku_sets)
    )

    result = queries.similar_customers(spark, source).collect()
    assert len({row[:2] for row in result if row[0] != row[1]}) == len(result)
    assert max(Counter(row.customer_id for row in result).values()) == 5
    for a, b, similarity in result:
        assert similarity == len(sku_sets[a] & sku_sets[b]) / len(
            sku_sets[a] | sku_sets[b]
        )
    assert (
        sum(row.similarity for row in result) >= 0.95 * np.sort(jaccard)[:, -5:].sum()
    )


def test_substitutes_share_buyers_but_not_baskets(spark, make_shop):
    baskets_by_diet = {
        "vegetarian": [["tofu", "dip"], ["lentil", "fizz"]],
        "carnivore": [["duck"], ["trout", None, "unlisted"]],
    }
    orders, items = [], []
    for number in range(60):
        diet = list(baskets_by_diet)[number % 2]
        for basket in baskets_by_diet[diet]:
            orders.append({"id": f"o{len(orders)}", "customer": f"c{number}"})
            items += [{"order_id": orders[-1]["id"], "sku": sku} for sku in basket]
    products = [
        {"sku": s, "type": "sandwich", "price": 900}
        for s in ("tofu", "lentil", "dip", "duck")
    ]
    products += [
        {"sku": "trout", "type": "sandwich"},
        {"sku": "fizz", "type": "beverage", "price": 0},
    ]
    source = make_shop(
        raw_orders=orders, raw_items=items, raw_products=products + products[:1]
    )
    substitutes_by_sku = defaultdict(list)
    result = queries.product_substitutes(spark, source)
    for sku, _, substitute in collect_sorted_tuples(
        result, "product_id", "pick_rank", "substitute_id"
    ):
        substitutes_by_sku[sku].append(substitute)
    assert substitutes_by_sku["tofu"] == ["lentil", "dip"]
    assert substitutes_by_sku["duck"] == ["trout"]
    assert "fizz" not in substitutes_by_sku


def test_substitutes_generalize_to_holdout_customers(spark, large_shop, make_shop):
    orders = [
        o for o in read_rows(large_shop, "raw_orders") if (o["customer"] or "") >= "8"
    ]
    train_order_ids = {order["id"] for order in orders}
    items = [
        item
        for item in read_rows(large_shop, "raw_items")
        if item["order_id"] in train_order_ids
    ]
    catalog = read_rows(large_shop, "raw_products")
    source = make_shop(raw_orders=orders, raw_items=items, raw_products=catalog)
    pairs = collect_sorted_tuples(
        queries.product_substitutes(spark, source), "product_id", "substitute_id"
    )

    holdout = get_purchased_products(large_shop, "customer < '8'").values()
    products, substitutes = zip(*pairs, strict=True)
    random_pairs = zip(
        products, random.Random(0).sample(substitutes, len(pairs)), strict=True
    )

    def count_shared_buyers(sku_pairs):
        return sum(
            a != b and a in skus and b in skus for a, b in sku_pairs for skus in holdout
        )

    assert count_shared_buyers(pairs) >= 1.5 * count_shared_buyers(random_pairs)


@pytest.mark.parametrize(
    ("keeps_old_habit", "added_share"), [(True, 1.0), (False, 0.0)]
)
def test_opening_impact_separates_incremental_from_cannibalized_revenue(
    spark, make_shop, keeps_old_habit, added_share
):
    opened_at = datetime(2024, 6, 3)
    orders = [{"store_id": "new"}, {"ordered_at": opened_at, "subtotal": 5}]
    for week in range(-13, 13):
        for customer in range(10):
            stores = {"old": 3}
            if week >= 0 and customer < 4:
                stores = {"new": 0} | (stores if keeps_old_habit else {})
            orders += [
                {"customer": f"c{customer}", "store_id": store, "subtotal": 1_000}
                | {"ordered_at": opened_at + timedelta(days=7 * week + weekday)}
                for store, weekday in stores.items()
            ]
    stores = [
        {"id": "new", "opened_at": opened_at},
        {"id": "old", "opened_at": datetime(2020, 1, 1)},
    ]
    source = make_shop(
        raw_orders=orders, raw_stores=[*stores, stores[0], {"id": "undated"}]
    )
    new_store, old_store = sorted(queries.store_opening_impact(spark, source).collect())
    assert (old_store.days_after, old_store.store_revenue, old_store.added_share) == (
        0,
        0,
        None,
    )
    assert new_store.raw_share == pytest.approx(added_share)
    assert (new_store.store_revenue, new_store.switched_customers) == (480, 4)
    assert new_store.added_share == pytest.approx(added_share)
    assert new_store.added_revenue == 480 * added_share
    assert new_store.taken_revenue == 480 - 480 * added_share


def test_opening_impact_recovers_incremental_share_despite_noise_and_shared_account(
    spark, make_shop
):
    rng = np.random.default_rng(0)
    opened_at = datetime(2024, 6, 3)
    orders = []

    def add_orders(customer, store, first_day, mean_orders):
        for day in rng.uniform(first_day, first_day + 84, rng.poisson(mean_orders)):
            sale = {"subtotal": int(rng.integers(500, 1_500)), "store_id": store}
            orders.append(
                sale | {"customer": customer, "ordered_at": opened_at + timedelta(day)}
            )

    for number in range(3_000):
        order_rate = rng.uniform(4, 12)
        is_nearby = number % 3 == 0
        add_orders(f"c{number}", "old", -84, order_rate)
        # Nearby customers switch to the new store and order twice as often.
        add_orders(
            f"c{number}", "new" if is_nearby else "old", 0, order_rate * (1 + is_nearby)
        )
    add_orders("walk-in", "old", -84, 5_000)
    add_orders("walk-in", "old", 0, 15_000)
    stores = [{"id": "new", "opened_at": opened_at}]
    stores += [
        {"id": f"p{days}", "opened_at": opened_at + timedelta(days)}
        for days in (80, 99)
    ]
    source = make_shop(raw_orders=orders, raw_stores=stores)

    for shared_account in ("", "walk-in"):
        new, late, planned = sorted(
            queries.store_opening_impact(spark, source, shared_account).collect()
        )
        assert abs(new.raw_share - 0.5) < 3 * new.added_share_error < 0.06
    assert (late.days_before, late.days_after, late.added_share) == (84, 4, None)
    assert (planned.days_before, planned.days_after, planned.store_revenue) == (
        69,
        0,
        0,
    )


def test_popular_products_that_never_share_a_basket_have_low_lift(spark, make_shop):
    orders = [{"id": f"o{n}", "customer": f"c{n // 2}"} for n in range(200)]
    source = make_shop(
        raw_orders=orders,
        raw_items=[{"order_id": f"o{n}", "sku": "ab"[n % 2]} for n in range(200)],
        raw_products=[{"sku": sku, "type": "sandwich"} for sku in "ab"],
    )
    # Co-occurrences: 0 observed, 50 expected under independence. Smoothing adds 10 to each.
    assert (
        collect_sorted_tuples(queries.product_substitutes(spark, source), "basket_lift")
        == [(10 / 60,)] * 2
    )


def test_taste_clusters_use_products_outside_top_1000(spark):
    common_skus = [f"staple{number}" for number in range(1_020)]
    histories = [
        (f"c{n:02}", [*common_skus, *[f"{'ab'[n % 2]}{i}" for i in range(20)]])
        for n in range(20)
    ]
    histories.append(("x", ["a0"]))
    df = create_small_dataframe(
        spark, histories, "customer_id string, items array<string>"
    )
    assignments = collect_sorted_tuples(
        tastes.assign_taste_clusters(df, groups=3), "customer_id", "taste_group"
    )
    even, odd = (
        {cluster for _, cluster in assignments[start:20:2]} for start in (0, 1)
    )
    assert len(even) == len(odd) == 1 and even != odd


def test_churn_model_learns_from_small_training_set(spark, make_shop):
    weeks_ago = {
        "regular": range(1, 50),
        "weekly": range(1, 45),
        "once": [48],
        "twice": [40, 42],
    }
    orders = [
        {
            "customer": name,
            "ordered_at": CUTOFF - timedelta(weeks=week),
            "order_total": 900,
        }
        for name in weeks_ago
        for week in weeks_ago[name]
    ]
    scores = queries.churn_scores(spark, make_shop(raw_orders=orders))
    probabilities = dict(
        collect_sorted_tuples(scores, "customer_id", "churn_probability")
    )
    assert probabilities["regular"] < 0.2 and probabilities["once"] > 0.8
