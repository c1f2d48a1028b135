"""A written demand panel that takes trip batches one by one, late ones too.

Under the table's folder lie

- ``counts/batch=<name>/day=<day>``: the vendor counts of each batch,
- ``panel/day=<day>``: the panel rows, summed over all batches,
- ``rows/day=<day>``: how many panel rows each zone has that day.

Merging a batch writes its own counts and rebuilds only the days it touches. A batch
merged again replaces its earlier counts, so a repeated run counts no trip
twice.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.operators.features import recent_features
from demandcast.operators.panel import panel_of_counts, vendor_counts

COUNTS = "zone_id int, hour timestamp_ntz, vendor long, demand long, measured long, distance double"
PANEL = ("zone_id int, hour timestamp_ntz, demand long, trip_count long, unique_vendors long, avg_distance double, "
         "total_distance double, is_holiday int")
ROWS = "zone_id int, rows long"
#: The farthest row that a demand feature looks back to.
REACH = 168


def add_up(counts: DataFrame) -> DataFrame:
    """Vendor counts of several batches as one row per zone, hour and vendor."""
    return counts.groupBy("zone_id", "hour", "vendor").agg(*[F.sum(c).alias(c) for c in ("demand", "measured", "distance")])


@dataclass(frozen=True)
class PanelTable:
    """The panel table in the folder ``root``, which need not exist yet."""

    spark: SparkSession
    root: str

    def _read(self, part: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{part}")

    def _spread(self, rows: DataFrame, key: str) -> DataFrame:
        """Rows dealt by ``key`` over all cores.

        These tables have few bytes, which Spark would put into one task, but many files to write or windows to fill.
        """
        return rows.repartition(self.spark.sparkContext.defaultParallelism, key)

    def counts(self) -> DataFrame:
        """Vendor counts with their ``batch`` and ``day``."""
        return self._read("counts", f"{COUNTS}, batch string, day date")

    def panel(self) -> DataFrame:
        """The panel as it stands, with its ``day``."""
        return self._read("panel", f"{PANEL}, day date")

    def merge(self, batch: str, trips: DataFrame) -> DataFrame:
        """Merge cleaned trips under a batch name; returns the ``zone_id, day`` that they touch.

        The days are listed on the driver: there is one for every calendar day of
        the batch at most, whatever its number of trips.
        """
        counts = vendor_counts(trips).withColumn("day", F.to_date("hour"))
        self._spread(counts, "day").write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/counts/batch={batch}")
        touched = self.counts().where(F.col("batch") == batch).select("zone_id", "day").distinct()
        self.rebuild([r.day for r in touched.select("day").distinct().collect()])
        return touched

    def rebuild(self, days: list[datetime.date]) -> None:
        """Sum all batches anew for some days and replace these days in the panel."""
        if not days:
            return
        panel = panel_of_counts(add_up(self.counts().where(F.col("day").isin(days)))).withColumn("day", F.to_date("hour"))
        self._replace_days(panel, "panel")
        written = self.panel().where(F.col("day").isin(days))
        self._replace_days(written.groupBy("zone_id", "day").agg(F.count(F.lit(1)).alias("rows")), "rows")

    def _replace_days(self, rows: DataFrame, part: str) -> None:
        (self._spread(rows, "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{self.root}/{part}"))

    def changes(self, batch: str) -> DataFrame:
        """Every panel row that a merged batch added or changed, with its demand without and with the batch."""
        days = [r.day for r in self.counts().where(F.col("batch") == batch).select("day").distinct().collect()]
        counts = self.counts().where(F.col("day").isin(days))
        own, others = F.col("batch") == batch, F.col("batch") != batch
        before = counts.groupBy("zone_id", "hour").agg(
            F.sum(F.when(others, F.col("demand"))).alias("demand_before"), F.bool_or(own).alias("touched")).where("touched")
        after = self.panel().where(F.col("day").isin(days)).withColumnRenamed("demand", "demand_after")
        change = F.when(F.col("demand_before").isNull(), "added").otherwise("changed")
        return before.join(after, ["zone_id", "hour"]).select(
            "zone_id", "hour", change.alias("change"), "demand_before", "demand_after", "unique_vendors",
            "avg_distance", "total_distance")

    def recent_features(self, touched: DataFrame) -> DataFrame:
        """Demand features of all rows that a change in the ``zone_id, day`` of ``touched`` can reach.

        A changed row reaches the zone's next 168 rows, and these look back 168 rows. The
        row counts per day tell which days hold them; no other day of the panel is read.
        """
        zone = Window.partitionBy("zone_id").orderBy("day")
        onward = zone.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        days = (self._read("rows", f"{ROWS}, day date").join(touched.select("zone_id").distinct(), "zone_id", "left_semi")
                .join(touched.select("zone_id", "day", F.lit(True).alias("changed")), ["zone_id", "day"], "left")
                .withColumn("through", F.sum("rows").over(zone)).withColumn("before", F.col("through") - F.col("rows")))
        last_change = F.last(F.when(F.col("changed"), F.col("through")), ignorenulls=True).over(zone)
        days = days.withColumn("reached", F.coalesce(F.col("before") - last_change < REACH, F.lit(False)))
        next_reached = F.first(F.when(F.col("reached"), F.col("before")), ignorenulls=True).over(onward)
        days = days.withColumn("first", next_reached).where(F.col("first") - F.col("through") < REACH).select(
            "zone_id", "day", "reached")
        listed = [r.day for r in days.select("day").distinct().collect()]
        # One row per zone and day is less than the panel has, however many trips there are.
        rows = self.panel().where(F.col("day").isin(listed)).join(F.broadcast(days), ["zone_id", "day"])
        return recent_features(self._spread(rows, "zone_id"), carry=["reached"]).where("reached").drop("reached")
