"""Tests that the shard lookup table is balanced and stable, and that written shards round-trip."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from skyrisk.llm.sharding import (
    assign_shards,
    build_lookup_table,
    generate_shard_names,
    plan_shard_moves,
    write_shards,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_dirty_data


@pytest.mark.parametrize("count, size", [(1, 2), (7, 7), (5, 101), (64, 65_537)])
def test_lookup_table_is_balanced_and_independent_of_shard_order(count, size):
    shards = generate_shard_names(count)
    lookup_table = build_lookup_table(shards, size)
    assert set(Counter(lookup_table).values()) <= {size // count, size // count + 1}
    assert set(lookup_table) == set(shards) and lookup_table == build_lookup_table(
        shards[::-1], size
    )


@pytest.mark.parametrize(
    "shards, size", [(["a"], 100), (["a"], 1), ([], 7), (["a", "a"], 7), ("abc", 2)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_adding_shard_rebalances_with_few_extra_moves(spark):
    docs_df = spark.range(50_000).toDF("doc_id")
    moves = plan_shard_moves(
        docs_df, generate_shard_names(19), generate_shard_names(20)
    ).toPandas()
    moves_to_new_shard = (moves.new_shard == "shard-00019").sum()
    assert (
        moves_to_new_shard == pytest.approx(2500, rel=0.1)
        and len(moves) - moves_to_new_shard < 500
    )


def test_shard_assignment_matches_lookup_table_without_shuffle(spark):
    shards = generate_shard_names(4)
    assigned_df = assign_shards(
        spark.range(1000).select(col("id").alias("doc_id")), shards, 101
    )
    assert_rows(
        assigned_df.select("slot", "shard").distinct(),
        enumerate(build_lookup_table(shards, 101)),
    )
    assert (
        "Exchange hash"
        not in assigned_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 5], ids=["empty", "odd"])
def test_written_shards_round_trip_input_rows(spark, tmp_path, texts):
    docs_df = add_dirty_data(documents(spark, texts))
    written_df = write_shards(docs_df, str(tmp_path / "shards"), ["007", "b"], 13)
    assert_rows(
        written_df.drop("slot", "shard"),
        collect_sorted_rows(docs_df.drop("slot", "shard")),
    )
    assignments_df = written_df.select("doc_id", "shard").distinct()
    assert assignments_df.count() == docs_df.select("doc_id").distinct().count()
    assert {row.shard for row in written_df.collect()} == (
        {"007", "b"} if texts else set()
    )
