"""Key ranges for parallel reads of a database query: equal shares, each row in exactly one range."""

import statistics

import pytest

from tickwright.sources.jdbc import range_predicates, range_starts_sql


def share_sizes(spark, keys, n):
    spark.createDataFrame([(k,) for k in keys], "id BIGINT").createOrReplaceTempView("range_rows")
    starts = [r[0] for r in spark.sql(range_starts_sql("SELECT id FROM range_rows", "id", n)).collect()]
    sizes = [spark.table("range_rows").where(p).count() for p in range_predicates(starts, "id")]
    assert sum(sizes) == len(keys)
    return sizes


def test_clustered_keys_give_even_ranges(spark):
    keys = [*range(900), *range(10**12, 10**12 + 90, 9), *(10**15 + 10**9 * k for k in range(90))]
    sizes = share_sizes(spark, keys, 8)
    assert len(sizes) == 8
    assert max(sizes) <= 2 * statistics.median(sizes)


@pytest.mark.parametrize("keys", [[], [None, None], [5], [5, 5, 5, None], [-3, None, 7, 7, 7, 7, 9], [1, 2, 3]])
def test_every_row_is_in_one_range(spark, keys):
    share_sizes(spark, keys, 4)
