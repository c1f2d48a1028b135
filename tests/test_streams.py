"""Streams end equal to the batch jobs, and a restart neither loses nor doubles rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from demandcast.operators import cleaning
from demandcast.operators.features import recent_features
from demandcast.operators.panel import hourly_zone_demand
from demandcast.operators.panel_table import PanelTable
from demandcast.plans import data, inputs, streams
from demandcast.session import fresh_path
from demandcast.streaming.core import ingest_trips
from tests.oracle import assert_same


def test_stream_panel_equals_batch(spark, small_dir):
    assert_same(streams.stream_hourly_demand(spark, small_dir),
                data.hourly_zone_demand(spark, small_dir).toPandas(), key=["zone_id", "hour"])


def test_stream_recent_features_equal_batch(spark, small_dir):
    batch = recent_features(data.hourly_zone_demand(spark, small_dir))
    assert_same(streams.stream_recent_features(spark, small_dir), batch.toPandas(), key=["zone_id", "hour"])


def test_ingest_restart_is_idempotent(spark, small_dir):
    root = fresh_path(spark, "restart")
    args = (f"{root}/clean", f"{root}/rejects", f"{root}/_checkpoint")
    ingest_trips(spark, small_dir, *args)
    first = spark.read.parquet(args[0]).count()
    ingest_trips(spark, small_dir, *args)
    assert spark.read.parquet(args[0]).count() == first
    assert first + spark.read.parquet(args[1]).count() == data.union_trip_batches(spark, small_dir).count()
    assert first == data.clean_trips(spark, small_dir).count()


def test_small_files_are_ingested_together(spark, small_dir, tmp_path):
    trips, folder, batches = pq.read_table(f"{small_dir}/trip_records.parquet"), tmp_path / "trip_records.parquet", []
    folder.mkdir()
    for k in range(5):
        pq.write_table(trips.slice(100 * k, 100), folder / f"part-{k}.parquet")
    pq.write_table(pq.read_table(f"{small_dir}/trip_backfill.parquet").slice(0, 50), tmp_path / "trip_backfill.parquet")
    root = fresh_path(spark, "small_files")
    ingest_trips(spark, str(tmp_path), f"{root}/clean", f"{root}/rejects", f"{root}/_checkpoint",
                 lambda clean, batch_id: batches.append(batch_id))
    assert len(batches) == 1
    assert spark.read.parquet(f"{root}/clean").count() + spark.read.parquet(f"{root}/rejects").count() == 550


def test_ingest_caches_no_batch(spark, small_dir, monkeypatch):
    root, levels, rejects = fresh_path(spark, "uncached"), [], cleaning.trip_rejects

    def note_level(batch):
        levels.append(batch.storageLevel)
        return rejects(batch)

    monkeypatch.setattr(cleaning, "trip_rejects", note_level)
    ingest_trips(spark, small_dir, f"{root}/clean", f"{root}/rejects", f"{root}/_checkpoint")
    assert levels and not any(level.useMemory or level.useDisk for level in levels)


def test_stream_answers_each_request_once(spark, small_dir):
    out = streams.stream_predictions(spark, small_dir)
    assert out.count() == out.select("request_id").distinct().count()


def test_streams_go_on_after_a_failure_and_with_a_late_file(spark, small_dir, tmp_path, monkeypatch):
    """A batch that failed after it was merged comes again, then a file with early hours arrives."""
    source, root = tmp_path / "source", fresh_path(spark, "resumed")
    source.mkdir()
    trips = pq.read_table(f"{small_dir}/trip_records.parquet")
    pq.write_table(trips.slice(600), source / "trip_records.parquet")
    pq.write_table(pq.read_table(f"{small_dir}/trip_backfill.parquet"), source / "trip_backfill.parquet")
    merge = PanelTable.merge

    def merge_and_fail(self, batch, rows):
        merge(self, batch, rows)
        raise RuntimeError("stopped after the merge")

    with monkeypatch.context() as broken:
        broken.setattr(PanelTable, "merge", merge_and_fail)
        with pytest.raises(PySparkException):
            streams.stream_recent_features(spark, str(source), root)
    streams.stream_recent_features(spark, str(source), root)
    pq.write_table(trips.slice(0, 600), source / "trip_records_late.parquet")
    features = streams.stream_recent_features(spark, str(source), root)
    panel = data.hourly_zone_demand(spark, small_dir)
    assert_same(features, recent_features(panel).toPandas(), key=["zone_id", "hour"])
    assert_same(PanelTable(spark, f"{root}/table").panel().drop("day"), panel.toPandas(), key=["zone_id", "hour"])


def test_late_trip_reaches_few_days(spark, small_dir):
    table = PanelTable(spark, fresh_path(spark, "late_trip"))
    trips = inputs.clean_trip_rows(spark, small_dir).where("PULocationID IN (161, 237)").cache()
    late = trips.where("PULocationID = 161 AND tpep_pickup_datetime >= '2024-02-01'").orderBy("tpep_pickup_datetime").limit(1)
    first = late.first()
    table.merge("early", trips.exceptAll(late))
    assert table.merge("late", late).count() == 1
    again = table.merge("late", late)
    full = recent_features(hourly_zone_demand(trips)).toPandas().set_index(["zone_id", "hour"]).sort_index()
    got = table.recent_features(again).toPandas().set_index(["zone_id", "hour"]).sort_index()
    own = full.loc[161]
    at = own.index.searchsorted(first.tpep_pickup_datetime.replace(minute=0, second=0))
    assert set(own.index[at:at + 169]) <= set(got.loc[161].index)
    assert set(got.index.get_level_values(0)) == {161} and len(got) <= 168 + 3 * 24
    assert (got.fillna(-1) - full.loc[got.index].fillna(-1)).abs().max().max() < 1e-9


def test_small_panel_is_worked_on_by_all_cores(spark, small_dir):
    """Its few bytes do not put all files, or the windows of all zones, into one task."""
    table = PanelTable(spark, fresh_path(spark, "spread"))
    touched = table.merge("first", inputs.clean_trip_rows(spark, small_dir))
    table.recent_features(touched).write.parquet(f"{table.root}/features")
    for part in ("rows", "features"):
        tasks = {f.name.split("-")[1] for f in Path(table.root.removeprefix("file:"), part).rglob("part-*.parquet")}
        assert len(tasks) > 1
