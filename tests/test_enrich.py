import pytest

from fieldstats.operators import enrich as EN
from fieldstats.plans import enrich as EJ
from tests.sqlcheck import assert_matches


@pytest.mark.parametrize("name", ["location_lookup", "region_locations", "weather_enrich", "region_yield_map"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_enrich_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(EJ, name)(spark, data_dir)
    assert_matches(df, getattr(EJ, name.upper() + "_SQL"), data_dir)


def _places(spark):
    # made-up places for the test
    rows = [("Capital", "city", "North", 1.0, 2.0), ("Town", "city", "South", 3.0, 4.0),
            ("North", "region", "North", 5.0, 6.0)]
    return spark.createDataFrame(rows, "place_name string, place_kind string, region string, lat double, lon double")


def test_unknown_place_gets_default(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    readings = spark.createDataFrame(
        [(1, "Town", t, 20.0, 50.0), (2, "town ", t, 21.0, 51.0), (3, "Station 17", t, None, None)],
        "reading_id bigint, place string, read_at timestamp, Temperature_C double, Humidity_pct double")
    out = {r.reading_id: r for r in EN.location_lookup(readings, _places(spark), "Capital").collect()}
    assert (out[1].lat, out[1].known) == (3.0, True)
    assert (out[2].lat, out[2].lon, out[2].known) == (1.0, 2.0, False)
    enriched = {r.place_name: r for r in EN.weather_enrich(readings, _places(spark)).collect()}
    assert (enriched["Capital"].Temperature_C, enriched["Capital"].Humidity_pct) == (26.0, 60.0)
    assert enriched["Capital"].read_at is None
    assert (enriched["Town"].Temperature_C, enriched["Town"].Humidity_pct) == (20.0, 50.0)


def test_latest_reading_null_value_uses_default(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    readings = spark.createDataFrame(
        [(1, "Town", t0, 20.04, 50.0), (2, "Town", t1, None, 55.55)],
        "reading_id bigint, place string, read_at timestamp, Temperature_C double, Humidity_pct double")
    town = [r for r in EN.weather_enrich(readings, _places(spark)).collect() if r.place_name == "Town"][0]
    assert (town.Temperature_C, town.Humidity_pct) == (26.0, 55.6)


def test_region_map_follows_filters(spark, sf001):
    north = EJ.region_yield_map(spark, sf001, regions=["North"]).collect()
    assert [r.Region for r in north] == ["North"] and north[0].lat is not None
    wheat = EJ.region_yield_map(spark, sf001, crops=["Wheat"]).collect()
    everything = EJ.region_yield_map(spark, sf001).collect()
    assert sum(r.Records for r in wheat) < sum(r.Records for r in everything)
