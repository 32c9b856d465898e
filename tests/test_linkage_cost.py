"""Test the shuffle volume of record linkage when no lookup table is small enough to broadcast."""

from __future__ import annotations

import pytest

from tests.support import collect_sorted, write_raw
from tests.work_done import work_done
from tillstar.matching.linkage import learned_customer_linkage

NUM_ORDERS = 6000


@pytest.mark.usefixtures("spread_out")
def test_shuffle_volume_is_bounded_for_orders_with_multiple_candidates(spark, tmp_path):
    # These synthetic names share an abbreviation, so every order has multiple candidate matches.
    names = [f"A{letter * 3} Zorn" for letter in "bcdefghijk"]
    orders = [
        (str(n), names[n % 10], str(n % 3), "2024-01-01", "sent")
        for n in range(NUM_ORDERS)
    ]
    source = write_raw(
        tmp_path,
        customers=[(str(n), name, None, None, None) for n, name in enumerate(names)],
        stores=[(str(n), "Shop", "Town", "West") for n in range(3)],
        orders=[*orders, (str(NUM_ORDERS), "A. Zorn", "0", "2024-01-01", "sent")],
    )
    with work_done(spark) as metrics:
        links_df = learned_customer_linkage(spark, source)
    actual = collect_sorted(links_df.select("order_id", "candidates", "name_match"))
    assert actual == [(NUM_ORDERS, 10, "abbreviated")]
    assert metrics.shuffled_rows < 8 * NUM_ORDERS
