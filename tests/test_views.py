"""Hand-worked cases of the wide pivot and the four views."""

from airq.operators import enrich, pivot, readings
from tests.rows import countries, readings as make


def _curated(spark, *rows):
    return enrich.curate(readings.clean(make(spark, *rows)), countries(spark))


def test_stations_at_one_time_collapse_to_their_maximum(spark):
    cur = _curated(spark, {"location": "S1", "value": "10"}, {"location": "S2", "value": "30"}, {"location": "S2", "value": "30"})
    wide = pivot.pivot_pollutants(cur, "city").collect()
    assert len(wide) == 1 and wide[0].pm25 == 30.0 and wide[0].co == 0.0 and wide[0].so2 == 0.0
