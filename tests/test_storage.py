"""Tests for versioned outputs, stored tables, model persistence and the score matrix."""

import pytest
from pyspark.sql import functions as F

from reelwise.model import FactorModel
from reelwise.session import TABLE_BUCKETS, create_small_dataframe
from reelwise.sources import scratch, stored_tables
from reelwise.sources.models import load_model, load_model_metadata, save_model
from reelwise.sources.stored_tables import BatchTable, DailyEventLog, KeyedTable
from reelwise.sources.versions import Versions
from tests.support import (
    assert_same_rows,
    assert_same_vectors,
    get_scanned_buckets,
    collect_vectors,
)

SCHEMA = "key long, value string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ("key",))


def with_injected_failure(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(F.raise_error("stopped").isNull())


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert scratch.create_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(spark)


def test_latest_returns_most_recent_commit(spark, tmp_path):
    store = Versions(spark, str(tmp_path))
    last_version = None
    for _ in range(20):
        assert store.latest() == last_version
        last_version = store.commit(last_version, [store.new_folder()])


def test_conflicting_commit_is_rejected(spark, tmp_path):
    store = Versions(spark, str(tmp_path))
    base_version = store.commit(None, [], writer="first")
    store.commit(base_version, [], writer="quick")
    with pytest.raises(FileExistsError):
        store.commit(base_version, [], writer="slow")
    assert store.current().facts == {"writer": "quick"}


def test_upsert_replaces_inserts_and_deletes_rows_by_key(spark, table):
    assert table.read().collect() == []
    table.upsert(
        create_small_dataframe(
            spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e")], SCHEMA
        )
    )
    snapshot_df = table.read()
    table.upsert(create_small_dataframe(spark, [(1, "f"), (5, "g"), (5, None)], SCHEMA))
    deleted_keys_df = create_small_dataframe(spark, [(2,), (3,)], "key long")
    table.upsert(create_small_dataframe(spark, [(3, "h")], SCHEMA), deleted_keys_df)
    assert_same_rows(table.read(), [(1, "f"), (3, "h"), (4, "e"), (5, "g"), (5, None)])
    assert_same_rows(snapshot_df, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e")])


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.replace(create_small_dataframe(spark, [(1, "a")], SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            with_injected_failure(
                spark.range(3).selectExpr("id AS key", "'b' AS value")
            )
        )
    assert_same_rows(table.read(), [(1, "a")])


def test_repeated_upserts_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",), small=True)
    for step in range(4):
        table.upsert(
            create_small_dataframe(spark, [(0, str(step)), (step + 1, "x")], SCHEMA),
            step=step,
        )
    assert_same_rows(table.read(), [(0, "3"), (1, "x"), (2, "x"), (3, "x"), (4, "x")])
    assert len(table.versions.current().folders) == 2
    assert table.versions.current().facts["step"] == 3
    assert len(table.versions.unused_folders()) == 3


def test_single_key_lookup_and_compaction_touch_one_bucket(
    spark, table, monkeypatch, configure
):
    monkeypatch.setattr(stored_tables, "COMPACT_AFTER", 2)
    table.replace(spark.range(100).selectExpr("id AS key", "'old' AS value"))
    configure(TABLE_BUCKETS.setting, 7)
    files_before = set(table.read().inputFiles())
    for value in ("new", "newer"):
        table.upsert(create_small_dataframe(spark, [(5, value)], SCHEMA))
    lookup_df = table.rows_for(create_small_dataframe(spark, [(5,)], "key int"))
    assert lookup_df.collect() == [(5, "newer")]
    assert len(lookup_df.inputFiles()) == 1
    assert set(table.read().inputFiles()) - files_before == set(lookup_df.inputFiles())
    assert (len(get_scanned_buckets(table.read())), table.read().count()) == (4, 100)


def test_event_log_prunes_by_day_and_deduplicates_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "COMPACT_AFTER", 2)
    event_log = DailyEventLog(spark, str(tmp_path), "day int, batch int")
    for batch_id in (0, 1, 1, 2):
        event_log.append(
            create_small_dataframe(
                spark,
                [(0, batch_id), (100 * batch_id - 50, batch_id)],
                event_log.schema,
            ),
            batch_id,
        )
    day_zero_df = event_log.rows_for(create_small_dataframe(spark, [(0,)], "day int"))
    assert_same_rows(day_zero_df, [(0, 0), (0, 1), (0, 2)])
    assert (len(day_zero_df.inputFiles()), event_log.read().count()) == (1, 6)


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1):
        table.append(create_small_dataframe(spark, [(batch_id, "a")], SCHEMA), batch_id)
    assert_same_rows(table.read(), [(0, "a"), (1, "a")])


def test_save_model_is_atomic(spark, odd, tmp_path):
    path, model = str(tmp_path), odd.model
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    save_model(FactorModel(model.users.limit(1), model.movies), path)
    save_model(model, path, note="second")
    with pytest.raises(Exception, match="stopped"):
        save_model(
            FactorModel(model.users.limit(2), with_injected_failure(model.movies)), path
        )
    loaded_model = load_model(spark.newSession(), path)
    assert_same_vectors(
        collect_vectors(loaded_model.users), collect_vectors(model.users), tolerance=0
    )
    assert_same_vectors(
        collect_vectors(loaded_model.movies), collect_vectors(model.movies), tolerance=0
    )
    assert load_model_metadata(spark, path) == {"note": "second", "rank": 10}
