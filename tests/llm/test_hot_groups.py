"""Test that the operators distribute a hot group (a third of all rows) without relying on AQE."""

import pytest

from tests.helpers import frame, rows_of, count_rows_per_task
from tests.llm.corpora import generate_text
from viewmill.llm import jobs, near_duplicates, substrings
from viewmill.operators.skew import HOT_KEY_ROWS_CONF

HOT_GROUP_SIZE = 600


@pytest.fixture
def bare(spark):
    """Create a session with no automatic broadcast joins, partition splitting or coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.files.openCostInBytes", "1g")
    session.conf.set(HOT_KEY_ROWS_CONF, 20)
    return session


@pytest.fixture
def stored(monkeypatch):
    """Record the columns and per-task row counts of each table the operators materialize."""
    table_stats = []

    def store_spy(df):
        stored_df = jobs.store(df)
        table_stats.append((stored_df.columns, count_rows_per_task(stored_df)))
        return stored_df

    for module in (near_duplicates, substrings):
        monkeypatch.setattr(module, "store", store_spy)
    return table_stats


def corpus(spark, texts):
    return frame(spark, "doc_id long, text string", list(enumerate(texts))).repartition(
        16
    )


def find_skewed_tables(stats):
    """Return tables of at least ``HOT_GROUP_SIZE`` rows where one task wrote over 25% of them."""
    large = [
        (columns, counts) for columns, counts in stats if sum(counts) >= HOT_GROUP_SIZE
    ]
    return [
        (columns, counts) for columns, counts in large if max(counts) > sum(counts) / 4
    ]


def test_exact_and_near_duplicates_do_not_skew_partitions(bare, stored):
    texts = [generate_text(40, "copied")] * HOT_GROUP_SIZE
    texts += [
        f"{generate_text(100, 'family')} end{index}" for index in range(HOT_GROUP_SIZE)
    ]
    texts += [generate_text(20, index) for index in range(HOT_GROUP_SIZE)]
    result = near_duplicates.cluster_near_duplicates(
        corpus(bare, texts), block_bytes=10_000
    )
    expected_clusters = (
        [0] * HOT_GROUP_SIZE
        + [HOT_GROUP_SIZE] * HOT_GROUP_SIZE
        + list(range(2 * HOT_GROUP_SIZE, 3 * HOT_GROUP_SIZE))
    )
    assert rows_of(result) == list(enumerate(expected_clusters))
    assert (
        find_skewed_tables([*stored, (result.columns, count_rows_per_task(result))])
        == []
    )


def test_frequent_passage_does_not_skew_partitions(bare, stored):
    texts = [generate_text(50, "passage")] * HOT_GROUP_SIZE + [
        generate_text(55, index) for index in range(2 * HOT_GROUP_SIZE)
    ]
    result = substrings.remove_repeated_spans(corpus(bare, texts))
    expected_removed = [0] + [50] * (HOT_GROUP_SIZE - 1) + [0] * (2 * HOT_GROUP_SIZE)
    assert rows_of(result, "document.doc_id", "n_removed") == list(
        enumerate(expected_removed)
    )
    assert find_skewed_tables(stored) == []


def test_second_pass_only_splits_passages_around_common_phrase(spark, stored):
    texts = [
        f"a{index} {generate_text(49, 'phrase')} b{index}"
        for index in range(HOT_GROUP_SIZE)
    ]
    texts += [texts[0]] + [generate_text(1_000, index) for index in range(200)]
    result = substrings.remove_repeated_spans(corpus(spark, texts), shard_words=10_000)
    assert rows_of(result.filter("n_removed > 0"), "document.doc_id", "n_removed") == [
        (HOT_GROUP_SIZE, 51)
    ]
    first_pass, second_pass = (
        sum(counts) for columns, counts in stored if columns == stored[0][0]
    )
    assert second_pass <= 2 * (HOT_GROUP_SIZE + 1) < first_pass / 5
