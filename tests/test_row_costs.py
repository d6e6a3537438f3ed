"""Tests that loads and imports avoid unnecessary per-row overhead."""

import pyarrow.parquet as pq
from planchet.session import overridden
from planchet.sources import warehouse
from planchet.sources.scratch import materialize
from planchet.sources.warehouse import Replace, Warehouse


def test_dictionary_encoding_is_disabled_for_raw_json(spark, tmp_path):
    coins_df = spark.range(500, numPartitions=1).selectExpr(
        "id AS api_id", "'{}' AS raw_json", "'Round' AS shape"
    )
    materialize(coins_df, str(tmp_path / "scratch"))
    Warehouse(spark, str(tmp_path / "tables")).commit(
        {"coins": Replace(coins_df, buckets=1), "copy": Replace(coins_df)}
    )
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in tmp_path.rglob("part-*.parquet")
    ]
    assert [
        [row_group.column(index).has_dictionary_page for index in (1, 2)]
        for row_group in row_groups
    ] == [[False, True]] * 3


def test_bucket_count_is_multiple_of_core_count(spark, empty_dir, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        warehouse,
        "estimated_bytes",
        lambda df: (3 * cores - 1) * warehouse._MIN_BUCKET_BYTES,
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": str(10 * cores)}):
        assert Warehouse(spark, empty_dir).buckets("coins") == 2 * cores
