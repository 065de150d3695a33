"""Run every catalog query against empty tables and tables with extreme values.

The queries run concurrently in one SparkSession, which also checks that they are isolated.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tests.brute_force import REPLAYS, compute_expected_rows
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    run_duckdb,
    get_reference_sql,
    write_tables,
)
from tests.odd_data import generate_extreme_rows
from tickloom.plans.catalog import Query, discover_queries
from tickloom.plans.research import aligned_price_panel

pytestmark = pytest.mark.slow


def collect_failures(check: Callable[[Query], None]) -> dict[str, BaseException]:
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(check, query)
            for name, query in discover_queries().items()
        }
    return {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)

    def check(query):
        assert collect_rows(query(spark, data_dir)) == []

    assert collect_failures(check) == {}


def test_queries_handle_extreme_values_and_many_duplicates(
    spark, tmp_path, small_slices
):
    data_dir = write_tables(tmp_path, **generate_extreme_rows(seed=7))

    def check(query):
        if query is aligned_price_panel:
            # The time grid spans years and has millions of rows, too many to compare row by row.
            sort_keys = [("symbol", "ascending"), ("ts_bin", "ascending")]
            actual = query(spark, data_dir).toArrow().sort_by(sort_keys)
            expected = (
                run_duckdb(data_dir, get_reference_sql(query))
                .sort_by(sort_keys)
                .cast(actual.schema)
            )
            assert actual.drop("volume").equals(expected.drop("volume"))
            assert np.allclose(actual["volume"], expected["volume"], rtol=1e-9)
            return
        rows = collect_rows(query(spark, data_dir))
        if query in REPLAYS or get_reference_sql(query):
            assert_same_rows(rows, compute_expected_rows(query, data_dir))

    assert collect_failures(check) == {}
