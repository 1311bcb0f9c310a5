"""Damaged weather responses are set aside and stop nothing."""

import datetime
import json

from shopworks.plans import weather
from shopworks.sources.schemas import RAW_SCHEMAS


def test_broken_payloads_and_impossible_dates(spark):
    # made-up responses, two of them damaged on purpose
    values = {v: [1.0, 2.0, 3.0] for v in weather.DAILY_VARIABLES}
    payloads = [json.dumps({"daily": {"time": ["2024-06-30", "2024-06-31", "12:30"], **values}}), '{"daily": {"time": [', '{"error": true}']
    at = datetime.datetime(2024, 7, 1)
    responses = spark.createDataFrame([(i, 1, "recent_weather", at, p) for i, p in enumerate(payloads)],
                                      RAW_SCHEMAS["weather_responses"])
    dim = weather.dim_location(weather.parse_locations(responses)[0])
    rows, bad = weather.parse_daily(responses, dim)
    assert [str(r.date) for r in weather.weather_daily_staging(rows).collect()] == ["2024-06-30"]
    assert {(r.response_id, r.reason) for r in bad.collect()} == {
        (0, "unreadable time"), (1, "unreadable JSON")}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert sum("from_json" in line and "(daily," in line for line in plan.splitlines()) == 1, plan
    assert {r.date for r in rows.collect()} == {"2024-06-30", "2024-06-31", "12:30"}
