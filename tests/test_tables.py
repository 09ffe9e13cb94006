"""Tests for persisted tables, published versions and scratch space."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from pricetrail.errors import (
    ConcurrentWriteError,
    MissingSourceError,
    PricetrailError,
    VerificationError,
)
from pricetrail.session import run_concurrently
from pricetrail.sources.tables import Table
from pricetrail.sources.versions import BatchLog, Version, list_superseded_folders
from pricetrail.sources.workspace import materialize, scratch_scope, get_shared_folder
from tests.building import stop_before_publishing
from tests.comparing import assert_rows


def build_key_value_df(spark, rows):
    values = ", ".join(
        f"({'NULL' if key is None else key}, {value})" for key, value in rows
    )
    return spark.sql(f"SELECT int(col1) AS key, col2 AS value FROM VALUES {values}")


@pytest.mark.parametrize("kinds", ["uuuuuuuu", "aaaaaa", "auuauaau"])
def test_table_matches_in_memory_model_across_compactions(spark, tmp_path, kinds):
    rng = random.Random(kinds)
    keys = [None, *range(6)]
    table = Table(spark, str(tmp_path), max_layers=3)
    expected = [(rng.choice(keys), rng.randrange(10**9)) for _ in range(20)]
    expected += [(key, rng.randrange(10**9)) for key in range(10, 1500)]
    table.replace(build_key_value_df(spark, expected))
    for batch_id, operation in enumerate(kinds):
        rows = [(key, batch_id) for key in rng.sample(keys, 2)]
        if operation == "u":
            table.upsert(build_key_value_df(spark, rows), ["key"], batch_id)
            expected = [row for row in expected if row[0] not in dict(rows)]
        else:
            table.append(build_key_value_df(spark, rows), batch_id)
        expected += rows
        assert_rows(table.read(), expected)
    assert table.batches() == list(range(len(kinds)))
    assert len(Version.latest(spark, table.path).note["layers"]) <= 3


def test_lookup_returns_latest_row_per_key(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for value, keys in enumerate([[None, 1, 2, 3], [None, 1], [1]]):
        table.upsert(build_key_value_df(spark, [(key, value) for key in keys]), ["key"])
    lookup_keys_df = build_key_value_df(
        spark, [(None, 0), (1, 0), (2, 0), (9, 0)]
    ).select("key")
    assert_rows(
        table.look_up(lookup_keys_df, ["key"], ["key"]), [(None, 1), (1, 2), (2, 0)]
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table")
    table.append(build_key_value_df(spark, [(1, 1)]), batch=1)
    snapshot_df = table.read()
    with stop_before_publishing("table", version=2):
        table.append(build_key_value_df(spark, [(2, 2)]), batch=2)
    assert table.batches() == [1]
    for _ in range(2):
        table.append(build_key_value_df(spark, [(2, 2)]), batch=2)
    assert_rows(table.read(), [(1, 1), (2, 2)])
    assert_rows(snapshot_df, [(1, 1)])


def test_row_count_mismatch_prevents_publishing(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(VerificationError, match="wrote 1 of 2"):
        table.replace(build_key_value_df(spark, [(1, 1)]), expected_rows=2)
    with pytest.raises(MissingSourceError):
        table.read()


def test_only_replaced_folders_are_superseded(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table")
    table.replace(build_key_value_df(spark, [(1, 1)]))
    first_folder = table.sole_folder()
    table.replace(build_key_value_df(spark, [(2, 2)]))
    table.append(build_key_value_df(spark, [(3, 3)]))
    with stop_before_publishing("table", version=4):
        table.append(build_key_value_df(spark, [(4, 4)]))
    assert list_superseded_folders(spark, table.path) == [urlparse(first_folder).path]


def test_concurrent_write_is_rejected(spark, tmp_path):
    base_version = Version.latest(spark, str(tmp_path))
    base_version.publish_next({"folder": "first"})
    with pytest.raises(ConcurrentWriteError):
        base_version.publish_next({"folder": "second"})


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def materialize_and_get_file(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    unscoped_file = materialize_and_get_file(spark.range(3))
    with scratch_scope():
        (scoped_file,) = run_concurrently(
            spark, lambda: materialize_and_get_file(spark.range(3))
        )
        assert (
            scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_file.exists()
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_does_not_fall_back_to_local_folder():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PricetrailError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_version_metadata_does_not_grow_with_consecutive_batches():
    batch_ids = [
        "raw_products",
        *(f"stream-{n}" for n in range(500)),
        1,
        2,
        4,
        "run-07",
    ]
    metadata = {}
    for batch_id in batch_ids:
        assert batch_id not in BatchLog(metadata)
        metadata = {"batches": BatchLog(metadata).plus(batch_id)}
    assert len(metadata["batches"]) == 5 and list(BatchLog(metadata)) == batch_ids
    assert all(batch_id in BatchLog(metadata) for batch_id in batch_ids)
    assert not any(
        batch_id in BatchLog(metadata)
        for batch_id in (0, 3, "stream-500", "run-7", "1", None)
    )


def test_clustered_table_read_is_pruned_to_lookup_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path), max_layers=2)
    table.replace(
        build_key_value_df(spark, [(key, 0) for key in [None, *range(50)]]),
        clustered_by=["key"],
    )
    for value in (1, 2):
        table.upsert(build_key_value_df(spark, [(7, value)]), ["key"])
    lookup_keys_df = build_key_value_df(spark, [(None, 0), (7, 0), (8, 0), (99, 0)])
    assert_rows(table.around(lookup_keys_df).read(), [(None, 0), (7, 2), (8, 0)])
    assert_rows(table.around(lookup_keys_df.limit(0)).read(), [])
    assert table.read().count() == 51
