"""Cluster customer accounts that are likely duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstar.functions.text import name_key
from tillstar.operators.components import connected_components
from tillstar.operators.joins import join_lookup, join_spread
from tillstar.operators.similarity import one_edit_links
from tillstar.operators.staging import stage
from tillstar.plans.silver import CleanedTables
from tillstar.sources.layouts import CUSTOMERS

_REGISTRATION_MATCH_COLUMNS = ["city", "registration_date"]


def customer_duplicate_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster duplicate accounts; ``cluster_id`` is the lowest customer id in each cluster.

    Accounts are linked if their name keys are equal, or if they share a city and registration
    date and their name keys are one edit apart. Empty names are never linked. Accounts with the
    same name key link to one representative rather than pairwise, so a common name adds at most
    one edge per account.
    """
    accounts = stage(
        CleanedTables.open(spark, source)
        .table(CUSTOMERS)
        .select(
            "customer_id",
            name_key(col("name")).alias("text"),
            *_REGISTRATION_MATCH_COLUMNS,
        ),
        "accounts",
    )
    named_accounts = accounts.where("text != ''")
    min_customer_id = F.min("customer_id").alias("id")
    exact_matches = join_spread(
        named_accounts,
        named_accounts.groupBy("text").agg(min_customer_id),
        "text",
        "customer_id",
    )

    registered_accounts = named_accounts.dropna(subset=_REGISTRATION_MATCH_COLUMNS)
    candidate_blocks = (
        registered_accounts.groupBy(*_REGISTRATION_MATCH_COLUMNS)
        .count()
        .where("count > 1")
    )
    name_variants = (
        join_lookup(
            registered_accounts,
            candidate_blocks,
            _REGISTRATION_MATCH_COLUMNS,
            "left_semi",
        )
        .groupBy(*_REGISTRATION_MATCH_COLUMNS, "text")
        .agg(min_customer_id)
    )
    fuzzy_matches = one_edit_links(
        stage(name_variants, "spellings"), _REGISTRATION_MATCH_COLUMNS
    )

    edges = exact_matches.select("id", "customer_id").union(fuzzy_matches)
    clusters = connected_components(accounts.select("customer_id"), edges)
    return clusters.toDF("customer_id", "cluster_id", "cluster_size")
