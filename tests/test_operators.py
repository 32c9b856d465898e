"""Test the operators against brute-force implementations on multi-partition data."""

from __future__ import annotations

import random
import statistics
from datetime import date
from itertools import accumulate, combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, ntile

from tests import brute_force
from tests.support import collect_sorted
from tillstar.operators import baskets, ranking, similarity
from tillstar.operators.baskets import Baskets
from tillstar.operators.components import connected_components
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.constraints import (
    ConstraintError,
    Constraints,
    enforce_constraints,
)
from tillstar.operators.dedupe import first_per_key, flag_first
from tillstar.operators.frames import create_small_dataframe
from tillstar.operators.similarity import one_edit_links, within_one_edit

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def dice() -> random.Random:
    return random.Random(5)


def test_first_per_key_respects_ordering_and_keeps_null_keys(spark):
    rows = [("a", 3), (None, 9), ("a", 1), ("b", 5), (None, 4), ("a", 2)]
    df = create_small_dataframe(spark, rows, "key string, position bigint")
    assert collect_sorted(first_per_key(df, ["key"], ["position"])) == [
        (None, 4),
        ("a", 1),
        ("b", 5),
    ]


def test_flag_first_keeps_all_rows_and_marks_one_eligible_row_per_key(spark, dice):
    rows = [
        (dice.choice([1, 1, 1, 2, 3, None]), n, dice.random() < 0.5) for n in range(300)
    ]
    first_positions = {
        key: position for key, position, eligible in reversed(rows) if eligible
    }
    df = create_small_dataframe(
        spark, rows, "key bigint, position bigint, eligible boolean"
    )
    flagged_df = flag_first(df, "key", "position", col("eligible"), "first")
    assert collect_sorted(flagged_df.select("position", "first")) == [
        (position, position in first_positions.values()) for position in range(300)
    ]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_and_running_totals_span_range_boundaries(spark, dice, size):
    ids = sorted(dice.sample(range(-400, 400), size))
    amounts = [dice.randrange(-5, 50) for _ in ids]
    df = create_small_dataframe(
        spark, dice.sample(list(zip(ids, amounts)), size), "id bigint, amount int"
    )
    row_numbers = range(1, size + 1)

    numbered_df, count = ranking.number_in_order(df, ["id"], "place")
    assert (collect_sorted(numbered_df), count) == (
        list(zip(ids, amounts, row_numbers)),
        size,
    )
    cumulative_df, total = ranking.running_total(
        df, ["id"], "amount", "so_far", place="place"
    )
    assert collect_sorted(cumulative_df) == list(
        zip(ids, amounts, accumulate(amounts), row_numbers)
    )
    assert total == sum(amounts)


def test_number_by_id_handles_dense_sparse_and_extreme_ids(spark, dice):
    sparse_ids = (dice.randrange(-(2**63), 2**63) for _ in range(50))
    ids = sorted(
        {-(2**63), *range(-130, 200), *range(1000, 1500, 7), *sparse_ids, 2**63 - 1}
    )
    df = create_small_dataframe(spark, zip(dice.sample(ids, len(ids))), "id bigint")
    assert collect_sorted(ranking.number_by_id(df, "id", "n")) == list(
        zip(ids, range(1, len(ids) + 1))
    )


@pytest.mark.parametrize("size", [1, 2, 9, 10, 11])
def test_ntile_label_matches_builtin_ntile(spark, size):
    label = ranking.ntile_label(col("id"), size, ["1", "2", "3"]).cast("int")
    comparison_df = spark.range(1, size + 1).select(
        label, ntile(3).over(Window.orderBy("id"))
    )
    assert all(actual == expected for actual, expected in comparison_df.collect())


def test_lower_median_is_exact_across_buckets(spark, dice):
    values_by_key = {
        "single": [7],
        "tied": [5] * 40 + [9] * 40,
        "wide": [dice.randrange(10**10) for _ in range(200)],
        "near a border": [2**17 + dice.randrange(-3, 3) for _ in range(101)],
    }
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    medians_df = ranking.lower_median(
        create_small_dataframe(spark, rows, "k string, v bigint"), "k", "v"
    )
    assert collect_sorted(medians_df) == sorted(
        (key, len(values), statistics.median_low(values))
        for key, values in values_by_key.items()
    )


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(spark, dice):
    chain = dice.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (95, 95),
        (99, 50),
    ]
    components_df = connected_components(
        spark.range(100), create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted(components_df) == brute_force.components(range(100), edges)


def _create_baskets(spark, transactions) -> Baskets:
    schema = "basket_id bigint, basket array<bigint>"
    return Baskets.of(create_small_dataframe(spark, enumerate(transactions), schema))


@pytest.mark.parametrize("min_count", [1, 3, 5])
def test_pair_counts_are_exact_with_large_and_oversized_baskets(
    spark, dice, monkeypatch, min_count
):
    monkeypatch.setattr(baskets, "GIANT_ITEMS", 80)
    sizes = [
        0,
        1,
        32,
        33,
        64,
        65,
        90,
        100,
        120,
        *(dice.randrange(6) for _ in range(150)),
    ]
    transactions = [sorted(dice.sample(range(-10, 110), size)) for size in sizes]
    actual = collect_sorted(_create_baskets(spark, transactions).pairs(min_count))
    assert {(a, b): n for a, b, n in actual} == brute_force.count_frequent_itemsets(
        transactions, 2, min_count
    )


def test_itemset_counts_are_exact_for_all_sizes(spark, dice):
    transactions = [sorted(dice.sample(range(9), dice.randrange(7))) for _ in range(60)]
    transactions += [[1, 2, 3, 4, 5], [1, 2, 3, 4, 5], [1, 2, 3, 4, 5, 77], [], [88]]
    actual = collect_sorted(_create_baskets(spark, transactions).itemsets(3))
    assert actual == sorted(
        (list(items), count)
        for size in range(2, 7)
        for items, count in brute_force.count_frequent_itemsets(
            transactions, size, 3
        ).items()
    )


@pytest.fixture(
    params=[similarity.WINDOWS, (16, 4, 1)], ids=["usual windows", "narrow windows"]
)
def texts(request, dice, monkeypatch) -> list[str]:
    monkeypatch.setattr(similarity, "WINDOWS", request.param)
    short_texts = {
        "".join(dice.choices("ab🌱", k=dice.randint(1, 4))) for _ in range(60)
    }
    long_text = "".join(dice.choices("cdé ", k=129))
    positions = (0, 63, 64, 128)
    edits = [("", 1), ("x", 0), ("y", 1), ("zz", 1)]
    variants = {
        long_text[:pos] + inserted + long_text[pos + n_deleted :]
        for pos in positions
        for inserted, n_deleted in edits
    }
    return sorted(short_texts | variants | {long_text, long_text + "x"})


def test_within_one_edit_finds_all_matches_at_any_edit_position(spark, texts):
    df = create_small_dataframe(spark, enumerate(texts), "id bigint, text string")
    matches_df = within_one_edit(df, df).where("probe_text <= text")
    distances = [
        (a, b, brute_force.edit_distance(a, b)) for a, b in combinations(texts, 2)
    ]
    expected = [(text, text, 0) for text in texts] + [
        row for row in distances if row[2] == 1
    ]
    assert collect_sorted(
        matches_df.select("probe_text", "text", "distance")
    ) == sorted(expected)


def test_one_edit_links_yield_same_components_as_pairwise_comparison(
    spark, dice, texts
):
    rows = [(n, text, dice.choice("xyz")) for n, text in enumerate(texts)]
    df = create_small_dataframe(spark, rows, "id bigint, text string, town string")
    all_edges = [
        (id_a, id_b)
        for (id_a, text_a, town_a), (id_b, text_b, town_b) in combinations(rows, 2)
        if town_a == town_b and brute_force.edit_distance(text_a, text_b) == 1
    ]
    nodes = range(len(rows))
    actual_edges = collect_sorted(one_edit_links(df, ["town"]))
    assert brute_force.components(nodes, actual_edges) == brute_force.components(
        nodes, all_edges
    )


def test_within_one_edit_handles_very_long_text(spark, dice):
    text = "".join(dice.choices("abé", k=200_000))
    variants = [(1, text[:123_456] + text[123_457:]), (2, f"x{text}x")]
    probes_df = create_small_dataframe(spark, [(0, text)], "id bigint, text string")
    matches_df = within_one_edit(
        probes_df, create_small_dataframe(spark, variants, "id bigint, text string")
    )
    assert collect_sorted(matches_df.select("id", "distance")) == [(1, 1)]


def _enforce_constraints(spark, parent_rows, child_rows) -> None:
    tables = {
        "parent": create_small_dataframe(
            spark, parent_rows, "parent_id bigint, day date, name string"
        ),
        "child": create_small_dataframe(
            spark, child_rows, "child_id int, parent_id bigint"
        ),
    }
    constraints = {
        "parent": Constraints(keys=("parent_id", "day"), required=("name",)),
        "child": Constraints(keys=("child_id",), foreign_keys={"parent_id": "parent"}),
    }
    enforce_constraints(tables.get, constraints)


def test_constraints_allow_null_and_duplicate_foreign_keys(spark):
    parent_rows = [(-1, date(2024, 1, 1), ""), (63, date(2024, 1, 2), "x")]
    _enforce_constraints(spark, parent_rows, [(1, -1), (2, -1), (3, None), (65, 63)])


def test_constraints_count_violations_by_type(spark):
    day = date(2024, 1, 1)
    parent_rows = [
        (1, day, None),
        (1, day, "x"),
        (1, None, "x"),
        (None, date.min, None),
    ]
    with pytest.raises(ConstraintError) as exc_info:
        _enforce_constraints(spark, parent_rows, [(1, 1), (2, 65), (3, 65), (4, 2)])
    assert exc_info.value.violations == {
        ("parent.parent_id", "repeated"): 2,
        ("parent.parent_id", "missing"): 1,
        ("parent.parent_id", "unknown"): 2,
        ("parent.day", "repeated"): 1,
        ("parent.day", "missing"): 1,
        ("parent.name", "missing"): 2,
    }


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = {}

    def run_job(name: str) -> None:
        if name == "failing":
            raise KeyError(name)
        completed[name] = spark.range(10).count() == 10

    with pytest.raises(KeyError):
        run_concurrently(spark, ["failing", "a", "b"], run_job)
    assert completed == {"a": True, "b": True}
