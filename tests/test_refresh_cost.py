"""Test that a refresh derives fact keys from file positions and writes each fact row once."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array_join, col, expr, sort_array

from tests.support import settings, collect_sorted
from tests.work_done import work_done
from tillstar.functions import text
from tillstar.operators import ranking
from tillstar.operators.frames import create_small_dataframe
from tillstar.plans.gold import refresh_gold
from tillstar.plans.silver import CleanedTables
from tillstar.plans.star_schema import FACTS
from tillstar.sources.warehouse import Warehouse


def test_sales_keys_are_assigned_without_intermediate_copy(spark, shop_warehouse):
    warehouse = Warehouse.at(spark, None)
    with work_done(spark) as metrics:
        refresh_gold(warehouse, CleanedTables.open(spark, shop_warehouse))
    keys = collect_sorted(warehouse.gold.current().read(FACTS).select("sales_key"))
    assert keys == list(zip(range(1, len(keys) + 1)))
    assert len(keys) < metrics.written_rows < 2 * len(keys)


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "kept", ["true", "false", "nullif(id % 97, 5) > 0", "id > 9000"]
)
def test_number_by_file_position_is_contiguous_regardless_of_file_splits(
    spark, tmp_path, kept
):
    path = str(tmp_path / "rows")
    spark.range(0, 20_000, 1, 2).write.option("parquet.block.size", 20_000).parquet(
        path
    )
    source_df = spark.read.parquet(path)
    numbered_df, count = ranking.number_by_file_position(
        source_df, expr(kept), "number"
    )
    expected = [
        (value, n)
        for n, (value,) in enumerate(collect_sorted(source_df.where(kept)), start=1)
    ]
    assert count == len(expected) and collect_sorted(numbered_df) == expected
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        assert collect_sorted(numbered_df) == expected


def test_name_key_two_word_fast_path_matches_general_path(spark):
    # Synthetic names with each code point up to U+3000 (the last whitespace) at word boundaries.
    names = (
        name for c in map(chr, range(0x3001)) for name in (f"{c}b{c}a M", f"ΟΣ É{c}")
    )
    df = create_small_dataframe(spark, zip(names), "name string").repartition(2)
    expected_key = array_join(sort_array(text.words(col("name"))), " ")
    assert (
        df.where(~text.name_key(col("name")).eqNullSafe(expected_key)).collect() == []
    )
