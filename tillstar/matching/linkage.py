"""Link orders with an abbreviated, misspelled or ambiguous name to the most likely customer.

Name matching generates the candidate accounts. A learned model then ranks them by the type of
name match, the account's order count overall and at this store, whether its town matches the
store's, and how well its bulk order rate fits this order.

The model is trained on pairs of an order's known buyer (positive) and another candidate
(negative). A buyer is known if a scanned loyalty card's account matches the name, or if the name
matches exactly one account. Orders of the second kind also yield synthetic examples with an
abbreviated name, so there is training data even without card scans.

An abbreviation can match many accounts, so orders are never joined to all their candidates.
Instead, each alias's accounts are pre-aggregated per *scope*: global, town and store. Each order
looks up its three scopes, which give the exact best account and total odds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.functions.accents import without_accents
from tillstar.functions.parsing import parse_id
from tillstar.functions.text import lower_case, name_key, strip_to_null
from tillstar.models.logistic import ROUNDING_DIGITS, LinearScore, fit_binary
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import create_small_dataframe, union_all
from tillstar.operators.joins import join_lookup, join_spread
from tillstar.operators.ranking import number_in_order, number_in_partition_order
from tillstar.operators.similarity import within_one_edit
from tillstar.operators.staging import scratch_scope, stage
from tillstar.plans.mart import CleanedMart
from tillstar.plans.silver import CleanedTables
from tillstar.sources.layouts import CARD_SCANS, CUSTOMERS, ORDERS, STORES
from tillstar.sources.raw import export_exists, read_raw

# Minimum average units per line for an order to count as bulk.
BULK_QUANTITY = 2
# Prior weight, in orders, for smoothing an account's bulk rate toward its customer type's rate.
_PRIOR_ORDERS = 3
_REMARKS_AND_PUNCTUATION = r"\([^()]*+\)|[.,;]"
# Name match and account features, with default weights for when no model can be fitted.
_NAME_FEATURES = {"abbreviated": -2.0, "mistyped": -2.0}
_ACCOUNT_FEATURES = {
    "log_orders": 1.0,
    "log_visits": 1.0,
    "same_town": 1.0,
    "habit": 1.0,
    "superseded": 0.0,
}
# Prefixes for a training pair's positive and negative accounts, and the profile columns of each.
_SIDES = ("own", "rival")
_HISTORY_COLUMNS = ("orders", "bulk_orders", "usual_bulk_share", "superseded")
_SAME_TOWN = "if(home = town, 1, 0)"


def learned_customer_linkage(
    spark: SparkSession, source: str, *, scans: str = ""
) -> DataFrame:
    """Return one row per order whose name has no exact account match, or more than one.

    ``assigned_customer_id`` is the customer assigned during cleaning. ``linked_customer_id`` is
    the best of the ``candidates``, ``name_match`` is the match type (``same``, ``abbreviated``
    or ``mistyped``), and ``probability`` is that account's share of the candidates' odds. All
    three are null if there is no candidate. If a candidate's card was scanned, the order is linked
    ``by_card`` with probability 1. Card scans are optional and are read from ``scans``, which
    defaults to ``source``.
    """
    with scratch_scope() as keep:
        card_scans = _read_card_scans(spark, scans or source)
        accounts, orders, towns = _stage_inputs(
            CleanedTables.open(spark, source), card_scans
        )
        alias_index = _explode_aliases(accounts).select("alias", "customer_id")
        alias_index = number_in_order(alias_index, alias_index.columns, "place").rows
        name_matches = stage(
            _build_name_matches(orders, accounts, alias_index), "readings"
        )
        orders = stage(
            _add_known_buyers(_join_name_matches(orders, accounts, name_matches)),
            "read-orders",
        )
        labelled_orders = orders.where("buyer_id IS NOT NULL")
        ambiguous_orders = orders.where("NOT is_certain")

        visits = labelled_orders.groupBy(
            col("buyer_id").alias("customer_id"), "store_id"
        ).agg(count("*").alias("visits"), count_if("is_bulk").alias("bulk_visits"))
        visits = stage(visits, "visits")
        profiles = stage(_build_account_profiles(accounts, visits), "profiles")
        name_model, account_model = _fit_pairwise_models(
            _build_training_pairs(labelled_orders, alias_index, towns, profiles, visits)
        )

        candidate_aliases = ambiguous_orders.select(
            explode("readings.alias").alias("alias")
        ).distinct()
        candidates = join_lookup(
            alias_index.drop("place"), candidate_aliases, "alias", "left_semi"
        )
        candidate_profiles = stage(
            candidates.join(profiles.drop("text"), "customer_id"), "aliases"
        )
        scope_scores = _fields(candidate_profiles, visits, towns, account_model)
        return keep(
            _select_best_links(ambiguous_orders, scope_scores, towns, name_model)
        )


def _normalize_name(name: Column) -> Column:
    return name_key(
        regexp_replace(without_accents(name), _REMARKS_AND_PUNCTUATION, " ")
    )


def _abbreviations(text: Column) -> Column:
    """Return the variants of a name key with its first or last word shortened to an initial."""
    first_abbreviated = regexp_replace(text, r"^([^ ])[^ ]++ ", "$1 ")
    last_abbreviated = regexp_replace(text, r" ([^ ])[^ ]++\z", " $1")
    return array_except(
        array(name_key(first_abbreviated), name_key(last_abbreviated)), array(text)
    )


def _aliases(text: Column) -> Column:
    """Return an account's aliases: its abbreviations, each suffixed with a dot, and its name."""
    abbreviations = transform(_abbreviations(text), lambda abbr: concat(abbr, lit(".")))
    return array_append(abbreviations, text)


def _explode_aliases(accounts: DataFrame) -> DataFrame:
    return accounts.where("text != ''").withColumn(
        "alias", explode(_aliases(col("text")))
    )


def _read_card_scans(spark: SparkSession, scans_dir: str) -> DataFrame:
    """Return the first parseable card id scanned for each order."""
    if export_exists(spark, scans_dir, CARD_SCANS):
        scans = read_raw(spark, scans_dir, CARD_SCANS)
    else:
        scans = create_small_dataframe(spark, [], CARD_SCANS.raw_schema.toDDL())
    id_columns = {
        "order_id": parse_id(col("order_nr")),
        "card_id": parse_id(col("customer_id")),
    }
    valid_scans = scans.withColumns(id_columns).dropna(subset=list(id_columns))
    return valid_scans.groupBy("order_id").agg(
        min_by("card_id", "line_no").alias("card_id")
    )


def _stage_inputs(
    cleaned: CleanedTables, card_scans: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stage and return accounts, orders and towns. Only unmatched orders have a ``text``."""
    town = lower_case(strip_to_null(col("city")))
    is_bulk = (col("units") >= col("line_count") * BULK_QUANTITY).eqNullSafe(True)
    tables = {
        "accounts": cleaned.table(CUSTOMERS).select(
            *("customer_id", "line_no", "customer_type"),
            _normalize_name(col("name")).alias("text"),
            town.alias("home"),
        ),
        "orders": cleaned.table(ORDERS)
        .join(CleanedMart(cleaned).order_sums(), "order_id", "left")
        .join(card_scans, "order_id", "left")
        .withColumns(
            {"is_bulk": is_bulk, "text": _normalize_name(col("unmatched_name"))}
        )
        .select("order_id", "customer_id", "store_id", "text", "card_id", "is_bulk"),
        "towns": cleaned.table(STORES).select("store_id", town.alias("town")),
    }
    staged_tables = run_concurrently(
        cleaned.spark, tables, lambda name: stage(tables[name], name)
    )
    accounts, orders, towns = staged_tables.values()

    name_stats = accounts.groupBy("text").agg(
        *map(expr, ("count(*) namesakes", "max(line_no) last"))
    )
    accounts = join_spread(accounts, name_stats, "text", "customer_id")
    accounts = stage(
        accounts.withColumn("superseded", expr("int(line_no < last)")), "accounts"
    )
    return accounts, orders, towns


def _build_name_matches(
    orders: DataFrame, accounts: DataFrame, alias_index: DataFrame
) -> DataFrame:
    """Return the alias matches (``readings``) for each distinct order or account name.

    A match holds the alias, the match type and the row range of its accounts in ``alias_index``.
    ``drill`` is a synthetic match on an abbreviation of the name, used to augment training data.
    """
    account_names = (
        accounts.where("text != ''")
        .groupBy("text")
        .agg(F.min("customer_id").alias("id"))
    )
    account_names = stage(account_names, "names")
    all_names = (
        orders.where("text != ''")
        .select("text")
        .union(account_names.select("text"))
        .distinct()
    )
    all_names = number_in_partition_order(all_names, "id").rows
    spelling_matches = within_one_edit(all_names, account_names).selectExpr(
        "probe_text AS text",
        "text AS alias",
        "if(distance = 0, 'same', 'mistyped') AS name_match",
    )
    abbreviation_matches = all_names.selectExpr(
        "text", "text || '.' alias", "'abbreviated' name_match"
    )
    synthetic_matches = account_names.select(
        "text", concat(get(_abbreviations(col("text")), 0), lit("."))
    )
    alias_ranges = alias_index.groupBy("alias").agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    candidate_matches = union_all(
        [
            spelling_matches,
            abbreviation_matches,
            synthetic_matches.toDF("text", "alias"),
        ],
        fill_missing=True,
    )
    match_type = coalesce("name_match", lit("abbreviated"))
    is_synthetic = isnull("name_match")
    match_struct = struct("alias", match_type.alias("name_match"), "first", "size")
    return (
        join_lookup(candidate_matches, alias_ranges, "alias", "inner")
        .groupBy("text")
        .agg(
            sort_array(collect_list(when(~is_synthetic, match_struct))).alias(
                "readings"
            ),
            F.max(when(is_synthetic, match_struct)).alias("drill"),
        )
    )


def _join_name_matches(
    orders: DataFrame, accounts: DataFrame, name_matches: DataFrame
) -> DataFrame:
    """Add the name matches and the cardholder's name to each order.

    Most orders have an assigned customer and either no card or that customer's card. These are
    shuffled only once, without the name column.
    """
    is_other_card = expr("card_id IS NOT NULL AND NOT card_id <=> customer_id")
    cardholders = accounts.selectExpr("customer_id AS card_id", "text AS card_text")
    other_card_orders = join_spread(
        orders.where(is_other_card), cardholders, "card_id", "order_id"
    )
    orders = union_all(
        [orders.where(~is_other_card), stage(other_card_orders, "carded")],
        fill_missing=True,
    )

    account_matches = accounts.select("customer_id", "text", "namesakes")
    account_matches = join_spread(account_matches, name_matches, "text", "customer_id")
    is_matched = isnotnull("customer_id")
    parts = (
        join_spread(
            orders.where(is_matched).drop("text"),
            account_matches,
            "customer_id",
            "order_id",
        ),
        join_spread(orders.where(~is_matched), name_matches, "text", "order_id"),
    )
    return union_all(parts, fill_missing=True).withColumns(
        {
            "card_text": expr("if(card_id = customer_id, text, card_text)"),
            "is_certain": col("namesakes").eqNullSafe(1) & (col("text") != ""),
        }
    )


def _add_known_buyers(orders: DataFrame) -> DataFrame:
    """Add ``buyer_id`` and the buyer's name match to orders whose buyer is known."""

    def find_name_match(aliases: Column) -> Column:
        return get(
            F.filter("readings", lambda match: array_contains(aliases, match["alias"])),
            0,
        )

    is_card_match = isnotnull("card_reading")
    unique_match_id = when(col("is_certain"), col("customer_id"))
    return (
        orders.withColumn("card_reading", find_name_match(_aliases(col("card_text"))))
        .withColumns(
            {
                "by_card": is_card_match,
                "buyer_id": when(is_card_match, col("card_id")).otherwise(
                    unique_match_id
                ),
                "buyer_reading": coalesce(
                    "card_reading", find_name_match(array("text"))
                ),
            }
        )
        .drop("card_id", "card_text", "card_reading", "text", "namesakes")
    )


def _build_account_profiles(accounts: DataFrame, visits: DataFrame) -> DataFrame:
    totals = visits.groupBy("customer_id").agg(
        F.sum("visits").alias("orders"), F.sum("bulk_visits").alias("bulk_orders")
    )
    profiles = accounts.join(totals, "customer_id", "left").fillna(
        {"orders": 0, "bulk_orders": 0, "customer_type": ""}
    )
    bulk_priors = profiles.groupBy("customer_type").agg(
        ((F.sum("bulk_orders") + 1) / (F.sum("orders") + 2)).alias("usual_bulk_share")
    )
    return join_lookup(profiles, bulk_priors, "customer_type")


def _account_features(get_column: Callable[[str], Column]) -> dict[str, Column]:
    """Build an account's features for the row's order; ``get_column`` resolves its columns."""
    bulk_share = (
        get_column("bulk_orders") + _PRIOR_ORDERS * get_column("usual_bulk_share")
    ) / (get_column("orders") + _PRIOR_ORDERS)
    return {
        "log_orders": log1p(get_column("orders")),
        "log_visits": log1p(coalesce(get_column("visits"), lit(0))),
        "same_town": get_column("same_town"),
        "habit": log(when(col("is_bulk"), bulk_share).otherwise(1 - bulk_share)),
        "superseded": get_column("superseded"),
    }


def _with_account_features(df: DataFrame) -> DataFrame:
    return df.withColumn("same_town", expr(_SAME_TOWN)).withColumns(
        _account_features(col)
    )


def _with_name_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {n: (col("name_match") == n).cast("int") for n in _NAME_FEATURES}
    )


def _sample_negatives(labelled_orders: DataFrame) -> DataFrame:
    """Sample a negative's index (``place``) per order and match, with both sides' name features.

    About half of the pairs are flipped (``won`` = 0) so that the classifier sees both classes.
    ``lot`` is a small integer used to salt skewed join keys.
    """
    observed_pairs_sql = "transform(readings, one -> struct(buyer_reading AS own, one AS rival, 1 AS is_real))"
    synthetic_pair_sql = """CASE WHEN is_certain AND buyer_id = customer_id
        THEN struct(drill AS own, drill AS rival, 0 AS is_real) END"""
    return (
        labelled_orders.selectExpr(
            "*",
            f"inline(array_compact(array_append({observed_pairs_sql}, {synthetic_pair_sql})))",
        )
        .where("own != rival OR own.size > 1")
        .withColumn("contest", xxhash64("order_id", "rival.alias", "is_real"))
        .selectExpr(
            *("buyer_id", "store_id", "is_bulk", "is_real"),
            "rival.first + pmod(contest, rival.size) AS place",
            "pmod(hash(contest), 2) AS won",
            "shiftrightunsigned(contest, 48) AS lot",
            *(f"{side}.size AS {side}_size" for side in _SIDES),
            *(
                f"int({side}.name_match = '{name}') AS {side}_{name}"
                for side in _SIDES
                for name in _NAME_FEATURES
            ),
        )
    )


def _build_training_pairs(
    labelled_orders: DataFrame,
    alias_index: DataFrame,
    towns: DataFrame,
    profiles: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Return one row per pair, with the positive (``own_``) and negative (``rival_``) histories.

    Pairs outnumber orders, so they carry compact numeric columns and no names to reduce shuffle
    size. Each order is excluded from its buyer's history to prevent target leakage.
    """

    def visit_key(id_column: str) -> Column:
        return struct(col(id_column).alias("customer_id"), "store_id").alias("visit")

    def prefix_history_columns(side: str) -> list[Column]:
        return [col(name).alias(f"{side}_{name}") for name in _HISTORY_COLUMNS]

    store_profiles = join_lookup(
        visits.join(profiles, "customer_id"), towns, "store_id"
    )
    positive_profiles = store_profiles.select(
        visit_key("customer_id"),
        *prefix_history_columns("own"),
        col("visits").alias("own_visits"),
        expr(_SAME_TOWN).alias("own_same_town"),
    )
    negative_profiles = alias_index.join(profiles, "customer_id").select(
        "place",
        col("customer_id").alias("rival_id"),
        "home",
        *prefix_history_columns("rival"),
    )
    samples = _sample_negatives(labelled_orders)
    base_pairs = join_spread(samples, negative_profiles, "place", "lot").where(
        "rival_id != buyer_id"
    )
    base_pairs = join_spread(
        base_pairs, towns, "store_id", "lot", probe=labelled_orders
    )
    base_pairs = base_pairs.withColumn("rival_same_town", expr(_SAME_TOWN))
    training_pairs = base_pairs = stage(
        base_pairs.drop("place", "home", "town"), "contests"
    )

    negative_visits = visits.select(
        visit_key("customer_id"), col("visits").alias("rival_visits")
    )
    for id_column, lookup in (
        ("rival_id", negative_visits),
        ("buyer_id", positive_profiles),
    ):
        keyed_pairs, probe = (
            df.select("*", visit_key(id_column)) for df in (training_pairs, base_pairs)
        )
        training_pairs = join_spread(
            keyed_pairs, lookup, "visit", "lot", probe=probe
        ).drop("visit")
    return training_pairs.withColumns(
        {
            "own_orders": expr("own_orders - 1"),
            "own_visits": expr("own_visits - 1"),
            "own_bulk_orders": expr("own_bulk_orders - int(is_bulk)"),
        }
    )


def _fit_pairwise_models(training_pairs: DataFrame) -> tuple[LinearScore, LinearScore]:
    """Fit the name and account models on the feature differences within each training pair."""

    def build_features(side: str) -> dict[str, Column]:
        def get_column(name: str) -> Column:
            return col(f"{side}_{name}")

        return {
            **{name: get_column(name) for name in _NAME_FEATURES},
            **_account_features(get_column),
            # Buyers in synthetic pairs have unique names, so they carry no signal for this feature.
            "superseded": get_column("superseded") * col("is_real"),
            # Correct for sampling bias: each account in a large candidate set is drawn less often.
            "log_field": log(get_column("size")),
        }

    positive, negative = map(build_features, _SIDES)
    features = tuple(positive)
    sign = 2 * col("won") - 1
    differences = training_pairs.select(
        "won",
        *((sign * (positive[name] - negative[name])).alias(name) for name in features),
    )
    weights = (
        _NAME_FEATURES
        | _ACCOUNT_FEATURES
        | fit_binary(differences, features, "won").weights
    )
    # Store and town weights must be non-negative for the three scopes to give an exact result.
    weights |= {name: max(weights[name], 0.0) for name in ("log_visits", "same_town")}
    name_model, account_model = (
        LinearScore(0.0, {name: weights[name] for name in names})
        for names in (_NAME_FEATURES, _ACCOUNT_FEATURES)
    )
    return name_model, account_model


def _fields(
    candidate_profiles: DataFrame,
    visits: DataFrame,
    towns: DataFrame,
    account_model: LinearScore,
) -> DataFrame:
    """Aggregate the best account and the incremental odds per alias, bulk flag and scope.

    Each account is scored globally, in its home town and at each store it has ordered from. A
    scope's incremental odds are the change in odds due to the feature specific to that scope.
    """
    global_scope, town_scope, store_scope = _blocking_scopes()
    store_profiles = join_lookup(
        candidate_profiles.join(visits, "customer_id"), towns, "store_id"
    )
    scope_dfs = (
        store_profiles.withColumn("scope", store_scope),
        candidate_profiles.withColumn("town", col("home")).withColumn(
            "scope", town_scope
        ),
        candidate_profiles.withColumn("scope", global_scope),
    )
    scoped_profiles = union_all(scope_dfs, fill_missing=True).withColumn(
        "is_bulk", explode(lit([False, True]))
    )
    odds = col("odds")
    is_global = col("scope") == global_scope
    scope_log_odds = when(
        isnull("visits"), account_model.weights["same_town"]
    ).otherwise(account_model.weights["log_visits"] * col("log_visits"))
    added_odds = when(is_global, odds).otherwise(odds - odds / exp(scope_log_odds))
    return (
        _with_account_features(scoped_profiles)
        .withColumn("odds", exp(account_model.log_odds()))
        .groupBy("alias", "is_bulk", "scope")
        .agg(
            F.max(struct("odds", "customer_id")).alias("best"),
            F.sum(added_odds).alias("added_odds"),
            count_if(is_global).alias("accounts"),
        )
    )


def _blocking_scopes() -> tuple[Column, Column, Column]:
    return lit("anywhere"), expr("'town ' || town"), expr("'store ' || store_id")


def _select_best_links(
    ambiguous_orders: DataFrame,
    scope_scores: DataFrame,
    towns: DataFrame,
    name_model: LinearScore,
) -> DataFrame:
    join_key = struct("alias", "is_bulk", "scope")
    orders_with_town = join_spread(ambiguous_orders, towns, "store_id", "order_id")
    order_matches = orders_with_town.select("*", inline_outer("readings"))
    scoped_matches = order_matches.withColumn(
        "scope", explode(array(*_blocking_scopes()))
    ).withColumn("field", join_key)
    scope_scores = stage(
        scope_scores.select(join_key.alias("field"), "best", "added_odds", "accounts"),
        "fields",
    )
    name_odds = exp(name_model.log_odds())
    odds = (col("best.odds") * name_odds).alias("odds")
    link = struct(odds, "best.customer_id", "name_match")
    card_link = expr(
        "struct(all_odds AS odds, buyer_id AS customer_id, buyer_reading.name_match)"
    )
    return (
        _with_name_features(
            join_spread(scoped_matches, scope_scores, "field", "order_id")
        )
        .groupBy("order_id", "customer_id", "by_card", "buyer_id", "buyer_reading")
        .agg(
            coalesce(F.sum("accounts"), lit(0)).alias("candidates"),
            F.max(when(isnotnull("best"), link)).alias("link"),
            F.sum(col("added_odds") * name_odds).alias("all_odds"),
        )
        .withColumn("link", when(col("by_card"), card_link).otherwise(col("link")))
        .select(
            "order_id",
            col("customer_id").alias("assigned_customer_id"),
            "candidates",
            col("link.customer_id").alias("linked_customer_id"),
            "link.name_match",
            F.round(col("link.odds") / col("all_odds"), ROUNDING_DIGITS).alias(
                "probability"
            ),
            "by_card",
        )
    )
