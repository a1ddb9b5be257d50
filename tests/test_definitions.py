"""Verify that each named query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql, setting
from viewmill.definitions import list_definition_names, definition
from viewmill.operators.skew import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_CONF
from viewmill.registry import get_named_queries

QUERIES = get_named_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in list_definition_names()]


@pytest.fixture(scope="module", params=["sample", "hostile", "crowded", "empty"])
def comparisons(request, spark):
    """Compare the selected queries with their SQL on one dataset, concurrently to save time.

    The ``hostile`` dataset uses a very low hot key threshold to exercise skew handling.
    """
    location = request.getfixturevalue(request.param)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, str(location)), definition(name), location
        )

    hot_key_rows = 4 if request.param == "hostile" else DEFAULT_HOT_KEY_ROWS
    with setting(spark, HOT_KEY_ROWS_CONF, hot_key_rows), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in selected_names}


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("category <> 'weird'"),
        lambda df: df.withColumn("installations", df.installations + 1),
        lambda df: df.withColumn("installations", df.installations.cast("int")),
    ],
    ids=["missing row", "wrong value", "wrong type"],
)
def test_comparison_detects_incorrect_result(spark, data_root, damage):
    location = data_root / "sf0.01"
    corrupted_df = damage(QUERIES["installation_histogram"](spark, str(location)))
    with pytest.raises(AssertionError):
        assert_matches_sql(corrupted_df, definition("installation_histogram"), location)
