"""Grids of hours are made where they are used, not sent between tasks."""

import datetime

from tablekit.plans import weather


def test_hourly_grid_is_not_shuffled(spark, tmp_path):
    at = datetime.datetime(2024, 1, 1)
    rows = [(1, 7, at, 5.0, 50, "auto"), (2, 7, at + datetime.timedelta(hours=3), float("nan"), 50, "auto"), (3, 7, at + datetime.timedelta(hours=5), 8.0, 50, "auto")]
    spark.createDataFrame(rows, "obs_id long, station_id long, observed_at timestamp_ntz, temp_c double, rel_humidity int, source string") \
        .write.parquet(f"{tmp_path}/weather_obs.parquet")
    found = weather.weather_hourly_resample(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert [(r.n_obs, r.mean_temp, r.temp_filled) for r in found.orderBy("hour").collect()] == \
        [(1, 5.0, 5.0), (0, None, 5.0), (0, None, 5.0), (1, None, 5.0), (0, None, 5.0), (1, 8.0, 8.0)]
    assert "Exchange" not in plan[:plan.index("Generate")]  # a plan lists its last step first
