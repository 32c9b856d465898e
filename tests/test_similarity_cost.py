"""Verify that edit-distance searches shuffle their many patterns instead of broadcasting them."""

from __future__ import annotations

import re

import pytest

from tests.work_done import work_done
from tillstar.operators.similarity import one_edit_links, within_one_edit
from tillstar.operators.staging import stage

SEARCHES = {
    "within_one_edit": lambda names: within_one_edit(names, names).where(
        "probe_id < id"
    ),
    "one_edit_links": lambda names: one_edit_links(names, []),
}


@pytest.mark.parametrize("search", SEARCHES)
def test_patterns_are_not_broadcast_when_input_is_below_broadcast_threshold(
    spark, search
):
    near_duplicates = spark.range(2000).selectExpr(
        "id", "md5(string(id DIV 2)) || id % 2 AS text"
    )
    names = stage(near_duplicates, "names")
    with work_done(spark) as metrics:
        matches = SEARCHES[search](names).select("probe_id", "id").collect()
    assert sorted(map(tuple, matches)) == [(n, n + 1) for n in range(0, 2000, 2)]
    plans = "\n".join(metrics.plans)
    assert "hashpartitioning(pattern" in plans
    assert not re.search(r"\) BroadcastExchange\nInput .*pattern", plans)
