"""Identity resolution: finding accounts that belong to the same person."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents_sum, dollar_sum_or_zero
from tillroll.functions.text import normalize_name
from tillroll.operators.components import connected_components
from tillroll.operators.frames import union_all
from tillroll.operators.fuzzy import one_edit_pairs
from tillroll.operators.skew import balanced_join
from tillroll.storage.scratch import materialize

# Shorter names, such as "guest" and "n/a", are placeholders.
MIN_NAME_LENGTH = 6
# Maximum number of names per party used for pooling. Any further names are matched per party.
_POOLED_NAMES = 16


def group_linked_accounts(
    customers: DataFrame, links: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each account with the smallest ID, size and total spend of its connected component."""
    edges = links.select("customer_id", "linked_id").toDF("a", "b")
    components = connected_components(edges).toDF("customer_id", "component")
    id_sources = [customers.select("customer_id"), edges.select("a"), edges.select("b")]
    known_ids = union_all(ids.toDF("customer_id") for ids in id_sources).withColumn(
        "listed", F.lit(True)
    )
    accounts = materialize(
        known_ids.unionByName(components, allowMissingColumns=True)
        .unionByName(
            orders.select("customer_id", "order_total_cents"), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.coalesce(F.max("component"), "customer_id").alias("component"),
            cents_sum("order_total_cents").alias("spend"),
        )
        .filter(F.col("customer_id").isNotNull() & F.col("listed"))
    )
    groups = accounts.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        dollar_sum_or_zero("spend").alias("group_spend"),
    )
    members = accounts.select("customer_id", "component")
    return balanced_join(members, groups, "component").drop("component")


def count_fuzzy_name_matches(customers: DataFrame) -> DataFrame:
    """Count each account's name matches within edit distance 1 and find the smallest matching ID.

    Matching accounts are counted without enumerating pairs, so a name shared by millions costs no
    more than any other. Accounts with the same set of names form a *party*, whose names are sorted
    by descending frequency. To avoid double counting, a party is counted only under its first
    matching name. Parties whose sorted names are identical up to that name are pre-aggregated into
    a *pool*, so a common name has one row instead of one per party.
    """
    members = _assign_parties(customers)
    matches = _count_matches_per_party(_assign_party_pools(members))
    first_match = F.when(
        F.col("least") == F.col("customer_id"), F.col("second")
    ).otherwise(F.col("least"))
    accounts = members.select("customer_id", "party")
    return (
        balanced_join(accounts, matches.filter(F.col("accounts") > 1), "party")
        .select(
            "customer_id",
            (F.col("accounts") - 1).alias("match_count"),
            first_match.alias("first_match_id"),
        )
        .distinct()
    )


def _assign_parties(customers: DataFrame) -> DataFrame:
    """Return one row per account and normalized `name`, with the account's `party` key."""
    names = materialize(
        customers.select("customer_id", normalize_name("customer_name").alias("name"))
        .filter(
            F.col("customer_id").isNotNull() & (F.length("name") >= MIN_NAME_LENGTH)
        )
        .distinct()
    )
    # Compute a 128-bit hash of the set of names without collecting them into an array.
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), "name")) for seed in (0, 1)]
    party_key = F.concat_ws("/", *hash_parts)
    account_parties = names.groupBy("customer_id").agg(party_key.alias("party"))
    return materialize(balanced_join(names, account_parties, "customer_id"))


def _assign_party_pools(members: DataFrame) -> DataFrame:
    """Return one row per party and name, with account stats, `earlier` names and a `pool` key."""
    account_stats = members.select(
        "party",
        "name",
        F.lit(1).alias("accounts"),
        F.col("customer_id").alias("least"),
        F.lit(None).alias("second"),
    )
    party_stats = materialize(_merge_account_stats(account_stats, "party", "name"))
    name_frequencies = party_stats.groupBy("name").agg(F.count("*").alias("commonness"))
    frequency_window = Window.partitionBy("party").orderBy(F.desc("commonness"), "name")
    top_names = (
        balanced_join(party_stats, name_frequencies, "name")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= _POOLED_NAMES)
        .groupBy("party")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "name")))["name"].alias(
                "leading"
            )
        )
    )
    rank = F.array_position("leading", F.col("name")).cast("int")
    earlier_names = F.when(rank > 0, F.slice("leading", 1, rank - 1)).otherwise(
        F.col("leading")
    )
    prefix_hash = F.md5(F.to_json(F.array_append(earlier_names, F.col("name"))))
    columns = {
        "earlier": earlier_names,
        "pool": F.when(rank > 0, prefix_hash).otherwise(F.col("party")),
    }
    pooled = balanced_join(party_stats, top_names, "party").withColumns(columns)
    return materialize(pooled.drop("leading"))


def _count_matches_per_party(parties: DataFrame) -> DataFrame:
    """Aggregate stats over all accounts that each party matches, including its own."""
    party_names = parties.select("party", "name")
    fuzzy_pairs = one_edit_pairs(
        party_names.select(F.col("name").alias("text")).distinct()
    )
    fuzzy_names = balanced_join(
        party_names, fuzzy_pairs.toDF("name", "near"), "name"
    ).select("party", "near")
    matched_names = materialize(party_names.union(fuzzy_names).distinct())

    pool_stats = materialize(_merge_account_stats(parties, "name", "pool", "earlier"))
    matched_pools = materialize(
        balanced_join(matched_names, pool_stats, "name").drop("name")
    )
    has_no_earlier_names = F.size("earlier") == 0
    later_name_matches = (
        matched_pools.withColumn("name", F.explode("earlier"))
        .join(
            matched_names.withColumn("is_reached", F.lit(True)),
            ["party", "name"],
            "left",
        )
        .groupBy(*matched_pools.drop("earlier").columns)
        .agg(F.count("is_reached").alias("reached_earlier"))
        .filter("reached_earlier = 0")
    )
    unique_matches = matched_pools.filter(has_no_earlier_names).unionByName(
        later_name_matches, allowMissingColumns=True
    )
    return _merge_account_stats(unique_matches, "party")


def _merge_account_stats(stats: DataFrame, *keys: str) -> DataFrame:
    """Merge stats of disjoint account sets into a total count and the two smallest IDs.

    The `second` ID is needed because `least`, the smallest matching ID, may be the account's own.
    """
    totals = stats.groupBy(*keys).agg(F.sum("accounts").alias("accounts"))
    # Spark applies this rank filter in each task before the shuffle, limiting skew from hot keys.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("least"))
    second_id_candidate = F.when(F.col("place") == 1, F.col("second")).otherwise(
        F.col("least")
    )
    smallest_ids = (
        stats.withColumn("place", rank)
        .filter(F.col("place") <= 2)
        .groupBy(*keys)
        .agg(F.min("least").alias("least"), F.min(second_id_candidate).alias("second"))
    )
    return totals.join(smallest_ids, list(keys))
