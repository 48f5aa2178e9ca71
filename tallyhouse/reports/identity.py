"""Identity resolution: link customer accounts that belong to the same person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import zero_if_null, sum_money
from tallyhouse.layers.sales import aggregate_purchases_by_customer
from tallyhouse.operators.components import (
    find_connected_components,
    build_edges_by_keys,
)
from tallyhouse.operators.keys import aggregate_for_skew_join

# Two accounts belong to the same person if they match on all columns of either list.
MATCH_KEYS = (["email"], ["full_name", "country", "age"])


def account_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster accounts into connected components, using the smallest customer id as the cluster id."""
    cluster_mapping = _linked_accounts(raw_customers)
    cluster_sizes = aggregate_for_skew_join(
        cluster_mapping, ["cluster_id"], (F.count("*") + 1).alias("size")
    )
    accounts = _with_cluster_id(raw_customers, cluster_mapping).join(
        cluster_sizes, "cluster_id", "left"
    )
    return accounts.selectExpr(
        "customer_id", "cluster_id", "coalesce(size, 1) AS cluster_size"
    )


def lifetime_value_by_person(raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate paid orders and revenue across each person's accounts, including those without an email.

    ``hidden_repeater`` flags people with multiple paid orders but at most one per account.
    """
    return (
        _with_cluster_id(raw_customers, _linked_accounts(raw_customers))
        .join(aggregate_purchases_by_customer(orders), "customer_id", "left")
        .groupBy(F.col("cluster_id").alias("person_id"))
        .agg(
            F.count("*").alias("accounts"),
            zero_if_null(F.sum("paid_orders")).alias("paid_orders"),
            sum_money("revenue").alias("revenue"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            F.expr(
                "count(paid_orders) > 1 AND max(paid_orders) = 1 AS hidden_repeater"
            ),
        )
    )


def _linked_accounts(raw_customers: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to its ``cluster_id``, omitting the smallest id in each cluster."""
    email = F.trim("email", F.lit(" \t"))
    # Lowercase ASCII letters only, as other characters in an address are case-sensitive. Few addresses need this step.
    normalized_email = F.when(
        email.rlike("[A-Z]"), F.translate(email, ascii_uppercase, ascii_lowercase)
    ).otherwise(email)
    accounts = raw_customers.select(
        F.col("id").alias("node"),
        F.when(email != "", normalized_email).alias("email"),
        "full_name",
        F.trim("country").alias("country"),
        "age",
    )
    email_edges, profile_edges = (
        build_edges_by_keys(accounts, "node", keys) for keys in MATCH_KEYS
    )
    return find_connected_components(email_edges.union(profile_edges)).toDF(
        "customer_id", "cluster_id"
    )


def _with_cluster_id(raw_customers: DataFrame, cluster_mapping: DataFrame) -> DataFrame:
    accounts = raw_customers.selectExpr("id AS customer_id").join(
        cluster_mapping, "customer_id", "left"
    )
    return accounts.withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
