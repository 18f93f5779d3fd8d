"""Tests that store commits are atomic and that ingest and merge jobs are idempotent."""

import pytest
from pyspark.sql.functions import col, lit

from reelrank.functions.ratings import RATING_KEY_COLS
from reelrank.jobs import ingest, merges
from reelrank.sources import store as store_module
from reelrank.sources.store import VersionedStore
from reelrank.sources.tables import Tables
from tests.support import assert_same_rows


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.publish("numbers", spark.range(3))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.write("numbers", spark.range(100))
        raise InterruptedError
    assert (store.n_versions(), store.read("numbers").count()) == (1, 3)
    store.publish("numbers", spark.range(5))
    assert (store.read("numbers").count(), store.read_appended("numbers").count()) == (
        5,
        8,
    )


def test_keyed_table_returns_latest_row_per_key_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "SNAPSHOT_INTERVAL", 3)
    monkeypatch.setattr(store_module, "SNAPSHOTS_PER_SHELF", 2)
    store, expected = VersionedStore(spark, str(tmp_path)), {}
    for version, keys in enumerate(
        [
            range(6),
            range(2, 4),
            range(3, 8),
            range(1),
            range(0),
            range(7, 9),
            range(2, 3),
        ]
    ):
        with store.commit() as commit:
            commit.upsert(
                "rows",
                spark.range(keys.start, keys.stop).withColumn("version", lit(version)),
                ["id"],
            )
        expected |= dict.fromkeys(keys, version)
        assert sorted(map(tuple, store.read_keyed("rows", ["id"]).collect())) == sorted(
            expected.items()
        )
        matched = store.read_matching("rows", ["id"], spark.range(2, 5))
        assert sorted(map(tuple, matched.collect())) == [
            (key, expected[key]) for key in (2, 3, 4)
        ]


def test_version_listing_stops_at_latest_directory_with_a_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "SNAPSHOT_INTERVAL", 1)
    monkeypatch.setattr(store_module, "SNAPSHOTS_PER_SHELF", 2)
    store = VersionedStore(spark, str(tmp_path))
    for version in range(6):
        store.publish("numbers", spark.range(version, version + 1))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.write("numbers", spark.range(100))
        raise InterruptedError
    assert store.read_appended("numbers").count() == 6 and store.read(
        "numbers"
    ).collect() == [(5,)]

    listings = []
    original_find = store_module.filesystem.find

    def spy_find(*args):
        listings.append(original_find(*args))
        return listings[-1]

    monkeypatch.setattr(store_module.filesystem, "find", spy_find)
    assert store.n_versions() == 6
    assert [len(paths) for paths in listings] == [4, 0, 2]


@pytest.mark.parametrize(
    ("job", "table"),
    [(ingest.ingest_ratings_csv, "ratings"), (ingest.ingest_movies_csv, "catalog")],
)
def test_ingestion_stores_valid_and_quarantined_records_idempotently(
    spark, odd_dir, tmp_path, job, table
):
    store = VersionedStore(spark, str(tmp_path))
    status_df = job(spark, odd_dir, store.path)
    valid_df, quarantine_df = store.read_together(table, "quarantine")
    assert_same_rows(
        valid_df, status_df.filter("status = 'ok'").drop("line_id", "status")
    )
    raw_df = Tables(spark, odd_dir)["rating_csv" if table == "ratings" else "movie_csv"]
    reasons_df = status_df.filter("status LIKE 'bad%'").select(
        "line_id", col("status").alias("reason")
    )
    assert_same_rows(quarantine_df, raw_df.join(reasons_df, "line_id"))

    job(spark, odd_dir, store.path)
    assert_same_rows(store.read(table), valid_df)
    assert_same_rows(store.read("quarantine"), quarantine_df)


@pytest.mark.parametrize("job", [merges.upsert_ratings, merges.upsert_catalog])
def test_upsert_is_idempotent(spark, odd_dir, tmp_path, job):
    first_result = job(spark, odd_dir, str(tmp_path))
    assert {row.action for row in first_result.collect()} == {
        "inserted",
        "updated",
        "kept",
    }
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)),
        first_result.withColumn("action", lit("kept")),
    )


def test_interrupted_merge_leaves_stored_ratings_unchanged(
    spark, odd_dir, tmp_path, monkeypatch
):
    store = VersionedStore(spark, str(tmp_path))
    merges.upsert_ratings(spark, odd_dir, store.path)
    original_ratings = store.read_keyed("ratings", RATING_KEY_COLS).toArrow()

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(store_module.filesystem, "touch", raise_interrupted)
    new_user_ratings = Tables(spark, odd_dir)["new_ratings"].withColumn(
        "user_id", col("event_id") + 1000
    )
    with pytest.raises(InterruptedError):
        merges.merge_ratings(store, new_user_ratings)
    assert_same_rows(store.read_keyed("ratings", RATING_KEY_COLS), original_ratings)
