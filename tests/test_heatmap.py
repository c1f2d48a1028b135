"""The weekly heatmap on a few made-up panel rows."""

import datetime

from demandcast.operators.profile import demand_heatmap


def test_heatmap_lists_every_hour_of_the_week(spark):
    at = datetime.datetime
    panel = spark.createDataFrame(
        [(1, at(2024, 1, 1, 5), 26), (2, at(2024, 1, 8, 5), 26), (3, at(2024, 1, 7, 23), 4), (9, at(2024, 1, 2), 1)],
        "zone_id int, hour timestamp_ntz, demand bigint")
    lookup = spark.createDataFrame([(1, "North"), (2, "North"), (3, None), (4, "South")],
                                   "LocationID int, Borough string")
    rows = demand_heatmap(panel, lookup).collect()
    assert len(rows) == 2 * 168
    busy = {(r.borough, r.day_of_week, r.hour_of_day): (r.total_demand, r.avg_demand) for r in rows if r.total_demand}
    assert busy == {("North", 0, 5): (52, 2.0), (None, 6, 23): (4, 4 / 26), (None, 1, 0): (1, 1 / 26)}
