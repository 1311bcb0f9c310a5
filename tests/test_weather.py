"""Flattening stored weather responses and the city-day analytics."""

from __future__ import annotations

import datetime as dt
import json

from helpers import make
from shopworks.plans import weather as W


# The location, payloads and measures below are made up for the tests.

def _responses(spark):
    geo = {"results": [{"id": 7, "name": "Testville", "country": "Nowhere", "country_code": "NW", "admin1": None,
                        "latitude": 1.5, "longitude": 2.5, "timezone": "UTC", "elevation": 10.0, "population": 5}]}
    days = ["2024-06-01", "2024-06-02", "2024-06-03"]

    def daily(prec, tmax, short=False):
        block = {"time": days, "temperature_2m_max": tmax, "temperature_2m_min": [1, 1, 1],
                 "temperature_2m_mean": [20, 20, None], "precipitation_sum": prec, "rain_sum": prec,
                 "snowfall_sum": [0, 0, 0], "wind_speed_10m_max": [10, 60, 10]}
        if short:
            block["rain_sum"] = prec[:2]
        return {"latitude": 1.5, "longitude": 2.5, "timezone": "UTC", "daily": block}

    hourly = {"latitude": 1.5, "longitude": 2.5, "timezone": "UTC",
              "hourly": {"time": ["2024-06-01T00:00", "2024-06-01T01:00"], "pm10": [1, 3], "pm2_5": [1, 1],
                         "carbon_monoxide": [1, 1], "nitrogen_dioxide": [1, 1], "ozone": [1, 1],
                         "european_aqi": [70, None]}}
    t0 = dt.datetime(2024, 6, 1, 6)
    rows = [
        (1, 7, "geocoding", t0, geo),
        (2, 8, "geocoding", t0, {"results": []}),
        (3, 7, "recent_weather", t0, daily([0, 25, 2], [36, 20, 31])),
        (4, 7, "recent_weather", t0 + dt.timedelta(days=1), daily([0, 25, 3], [36, 20, 31])),
        (5, 7, "forecast", t0, daily([0, 0, 2], [30, 20, 31])),
        (6, 7, "forecast", t0, daily([0, 0, 2], [30, 20, 31], short=True)),
        (7, 7, "recent_weather", t0, {"error": True, "reason": "made-up failure for the test"}),
        (8, 7, "air_quality", t0, hourly),
    ]
    return make(spark, "weather_responses", [
        {"response_id": i, "location_id": loc, "kind": k, "extracted_at": t, "payload": json.dumps(p)}
        for i, loc, k, t, p in rows])


def test_flatten_and_quarantine(spark):
    resp = _responses(spark)
    locs, bad_geo = W.parse_locations(resp)
    assert [r.city_name for r in locs.collect()] == ["Testville"]
    assert [r.response_id for r in bad_geo.collect()] == [2]
    dim = W.dim_location(locs)
    daily, bad_daily = W.parse_daily(resp, dim)
    assert [r.response_id for r in bad_daily.collect()] == [6]
    assert daily.count() == 9  # three responses of three days; the error payload gives none
    row = daily.filter("source_name = 'recent_weather' AND date = '2024-06-03'").first()
    assert row.temperature_2m_mean is None and row.city_name == "Testville"
    hourly, bad_hourly = W.parse_hourly(resp, dim)
    assert hourly.count() == 2 and bad_hourly.count() == 0


def test_city_day_risk_and_streaks(spark):
    resp = _responses(spark)
    dim = W.dim_location(W.parse_locations(resp)[0])
    daily = W.parse_daily(resp, dim)[0]
    staging = W.weather_daily_staging(daily)
    got = {r.date.day: r.precipitation_sum for r in staging.collect()}
    assert got == {1: 0.0, 2: 25.0, 3: 3.0}  # the later extract wins
    air = W.air_quality_daily(W.parse_hourly(resp, dim)[0])
    a = air.first()
    assert a.hours == 2 and a.poor_hours == 1 and a.max_aqi == 70.0 and a.pm10 == 2.0
    city_day = W.city_weather_day(staging, air)
    flags = {r.date.day: r for r in W.weather_flags(city_day).collect()}
    assert flags[1].is_hot and flags[1].is_polluted and not flags[1].is_rainy
    assert flags[2].is_rainy and flags[2].is_windy
    risk = W.weather_risk(city_day).first()
    assert (risk.heavy_rain_days, risk.high_wind_days, risk.extreme_heat_days, risk.risky_days) == (1, 1, 1, 2)
    streak = W.longest_risk_streak(city_day).first()
    assert streak.longest_streak == 2 and streak.streak_start == dt.date(2024, 6, 1)
    top = W.extreme_city_days(city_day, n=1).first()
    assert top.date == dt.date(2024, 6, 1) and top.risk_flags == 2
    comfort = W.city_comfort_index(city_day).first()
    assert comfort.days == 3 and comfort.comfortable_days == 0 and comfort.comfort_rank == 1


def test_forecast_accuracy(spark):
    resp = _responses(spark)
    dim = W.dim_location(W.parse_locations(resp)[0])
    daily = W.parse_daily(resp, dim)[0]
    acc = W.forecast_accuracy(daily, W.weather_daily_staging(daily))
    rows = {r.date.day: r for r in acc.collect()}
    assert rows[2].horizon_days == 1 and rows[2].temp_max_error == 0.0
    assert rows[2].missed_rain is True and rows[1].missed_rain is False
    summary = {r.group_value: r for r in W.forecast_error_summary(acc).collect()}
    assert summary["1"].forecasts == 1 and summary["0"].max_abs_temp_error == 6.0


def test_staging_grains(spark):
    resp = _responses(spark)
    locs = W.parse_locations(resp)[0]
    dim = W.dim_location(locs)
    daily = W.parse_daily(resp, dim)[0]
    hourly = W.parse_hourly(resp, dim)[0]
    assert W.weather_staging(locs, "locations").count() == 1
    assert W.weather_staging(daily, "recent_weather").count() == 3
    assert W.weather_staging(daily, "forecast").count() == 3
    aq = W.weather_staging(hourly, "air_quality").orderBy("hour").collect()
    assert [r.hour.hour for r in aq] == [0, 1]


def test_csv_export_round_trip(spark, sf_small):
    from shopworks.jobs import weather as J
    from shopworks.jobs.common import table_path
    counts = {r.dataset: r.row_count for r in J.weather_extract_csv(spark, sf_small).collect()}
    assert counts["raw_locations"] == J.weather_locations(spark, sf_small).count()
    daily = J.weather_daily_rows(spark, sf_small)
    assert counts["raw_weather_daily"] == daily.filter("source_name = 'recent_weather'").count()
    assert counts["raw_forecast_daily"] == daily.filter("source_name = 'forecast'").count()
    assert counts["raw_air_quality_hourly"] == J.air_quality_hourly_rows(spark, sf_small).count()
    back = spark.read.option("header", True).csv(table_path(spark, sf_small, "exports/raw_locations"))
    assert back.columns[:2] == ["location_id", "city_name"]
    # a second export replaces the first
    again = {r.dataset: r.row_count for r in J.weather_extract_csv(spark, sf_small).collect()}
    assert again == counts
