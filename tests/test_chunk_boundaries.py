"""Ordered windows give the same answer when groups are cut into many small chunks, so the
halo copies and the carries between chunks are exercised (the default chunk is 1M rows)."""

import pytest

from tablekit.plans import weather
from tests.helpers import compare


@pytest.mark.parametrize("job", ["temp_change_between_obs", "weather_rolling_obs", "weather_forward_fill",
                                 "weather_interpolate"])
@pytest.mark.parametrize("chunk_rows", [1, 7])
def test_weather_windows_with_small_chunks(spark, base, job, chunk_rows):
    compare(getattr(weather, job)(spark, base, chunk_rows=chunk_rows), getattr(weather, f"{job.upper()}_SQL"), base)


def test_rolling_24h_with_day_chunks(spark, base):
    compare(weather.weather_rolling_24h(spark, base, chunk_us=24 * 3600 * 1_000_000),
            weather.WEATHER_ROLLING_24H_SQL, base)
