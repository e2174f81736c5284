"""Customer taste clusters and product recommendations based on popularity within each cluster.

Matrix factorisation would send all buyers of a best seller to one task. Here every step scans the
customers and updates a small model, so popular products and heavy buyers cannot cause data skew.
"""

from datetime import date
from threading import Lock

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, PCA, CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.order_items import select_sold_items
from tillroll.operators.frames import repartition_deterministically
from tillroll.operators.itemsets import collect_itemsets
from tillroll.operators.neighbours import nearest_sets
from tillroll.operators.skew import balanced_join
from tillroll.storage.scratch import materialize

TASTE_CLUSTERS = 8

_PCA_COMPONENTS = 8
# Scores are smoothed with a prior of this many average customers to stabilise small clusters.
_PRIOR_CUSTOMERS = 50

# Spark's PCA can hang or fail to converge when two threads of an application fit concurrently.
_FIT_LOCK = Lock()


def recommend_products(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_k: int = 10,
    groups: int = TASTE_CLUSTERS,
) -> DataFrame:
    """Recommend to each buyer the top menu products in their cluster that they have not bought."""
    sold_items = select_sold_items(
        items, orders.filter(F.col("order_date") < cutoff), "customer_id"
    )
    purchases = sold_items.join(products, "product_id", "left_semi")
    histories = materialize(collect_itemsets(purchases, "customer_id", "product_id"))
    clustered = materialize(assign_taste_clusters(histories, groups))
    top_unpurchased = F.slice(F.array_except("ranking", "items"), 1, top_k)
    return (
        balanced_join(clustered, _rank_products_per_cluster(clustered), "taste_group")
        .select(
            "customer_id",
            F.posexplode(top_unpurchased).alias("pick_rank", "product_id"),
        )
        .withColumn("pick_rank", F.col("pick_rank") + 1)
    )


def assign_taste_clusters(
    histories: DataFrame, groups: int = TASTE_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Cluster customers by the `items` that they have bought.

    IDF gives rare products more weight, PCA keeps the patterns that many customers share, and
    L2 normalisation prevents purchase volume from determining the cluster.
    """
    n_customers = histories.count()
    buyer_counts = (
        histories.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    # The collect is bounded by the menu size. Products that every customer bought carry no signal.
    vocabulary = sorted(
        row.item for row in buyer_counts.filter(F.col("count") < n_customers).collect()
    )
    if not vocabulary:
        return histories.withColumn("taste_group", F.lit(0))
    stages = [
        CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="items", outputCol="bought"
        ),
        IDF(inputCol="bought", outputCol="weighted"),
        PCA(
            k=min(_PCA_COMPONENTS, len(vocabulary)),
            inputCol="weighted",
            outputCol="taste",
        ),
        Normalizer(inputCol="taste", outputCol="features"),
        KMeans(k=groups, seed=seed, maxIter=10, tol=0.01, predictionCol="taste_group"),
    ]
    with _FIT_LOCK:
        model = Pipeline(stages=stages).fit(
            repartition_deterministically(histories, "customer_id", n_customers)
        )
    return model.transform(histories).select(*histories.columns, "taste_group")


def find_similar_customers(
    orders: DataFrame,
    items: DataFrame,
    n_passes: int,
    neighbours: int = 5,
    min_products: int = 10,
) -> DataFrame:
    """Find nearest neighbours by product overlap among buyers of at least `min_products` products."""
    histories = collect_itemsets(
        select_sold_items(items, orders, "customer_id"), "customer_id", "product_id"
    )
    eligible = materialize(
        histories.filter(F.size("items") >= min_products).toDF("id", "items")
    )
    return nearest_sets(eligible, neighbours, orders=n_passes).withColumnRenamed(
        "id", "customer_id"
    )


def _rank_products_per_cluster(clustered: DataFrame) -> DataFrame:
    """Rank all purchased products for each cluster by smoothed buyer count, highest first."""
    n_customers, max_cluster_id = clustered.agg(
        F.count("*"), F.max("taste_group")
    ).first()
    prior = _PRIOR_CUSTOMERS * F.count("*") / n_customers
    clusters = range((max_cluster_id or 0) + 1)
    scores = F.array(
        *[F.count_if(F.col("taste_group") == cluster) + prior for cluster in clusters]
    )
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("liking"), "product_id")))
    return materialize(
        clustered.select("taste_group", F.explode("items").alias("product_id"))
        .groupBy("product_id")
        .agg(scores.alias("likings"))
        .select("product_id", F.posexplode("likings").alias("taste_group", "liking"))
        .groupBy("taste_group")
        .agg(ranked["product_id"].alias("ranking"))
    )
