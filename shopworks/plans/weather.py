"""Weather analytics from stored weather-service responses.

The raw table keeps each response's JSON text. Parsing uses ``from_json``
with a declared schema and ``posexplode`` over the ``time`` array; every
value array is indexed by position, so a response becomes its rows inside
one task without any Python code. The derived tables are per city and day,
which the calendar keeps small per location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopworks.functions.columns import to_day
from shopworks.operators.dedupe import latest_per_key

LOCATION_FIELDS = [("id", T.LongType()), ("name", T.StringType()), ("country", T.StringType()),
                   ("country_code", T.StringType()), ("admin1", T.StringType()),
                   ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
                   ("timezone", T.StringType()), ("elevation", T.DoubleType()),
                   ("population", T.LongType())]
GEOCODING_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(
    T.StructType([T.StructField(n, t) for n, t in LOCATION_FIELDS])))])

DAILY_VARIABLES = ["temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
                   "precipitation_sum", "rain_sum", "snowfall_sum", "wind_speed_10m_max"]
HOURLY_VARIABLES = ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "ozone", "european_aqi"]


def _series_schema(block: str, variables: list[str]) -> T.StructType:
    fields = [T.StructField("time", T.ArrayType(T.StringType()))] + [
        T.StructField(v, T.ArrayType(T.DoubleType())) for v in variables]
    return T.StructType([
        T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()), T.StructField(block, T.StructType(fields))])


LOCATION_COLUMNS = ["location_id", "city_name", "country", "country_code", "admin1", "latitude",
                    "longitude", "timezone", "elevation", "population", "extracted_at"]


def parse_locations(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Geocoding responses to (location rows, quarantine rows).

    The first result gives the location; responses with an empty or missing
    result list go to the quarantine with a reason.
    """
    g = responses.filter(F.col("kind") == "geocoding").select(
        "response_id", "extracted_at",
        F.get(F.from_json("payload", GEOCODING_SCHEMA).getField("results"), 0).alias("r"))
    rows = g.filter(F.col("r").isNotNull()).select(
        F.col("r.id").alias("location_id"), F.col("r.name").alias("city_name"),
        *[F.col(f"r.{n}").alias(n) for n, _ in LOCATION_FIELDS[2:]], "extracted_at")
    bad = g.filter(F.col("r").isNull()).select(
        "response_id", F.lit("geocoding").alias("kind"), F.lit("no geocoding result").alias("reason"))
    return rows, bad


def dim_location(locations: DataFrame) -> DataFrame:
    """One row per location: its latest geocoding extract."""
    return latest_per_key(locations, ["location_id"], "extracted_at").select(*LOCATION_COLUMNS)


def _parse_series(responses: DataFrame, kinds: list[str], block: str, variables: list[str],
                  time_name: str, dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    # exploding an array of one keeps later filters above the parser, which so runs once per response
    parsed = responses.filter(F.col("kind").isin(*kinds)).select(
        "response_id", "location_id", "kind", "extracted_at", "payload",
        F.explode(F.array(F.from_json("payload", _series_schema(block, variables)))).alias("p"))
    # a whole answer without data, such as an error message, is no damage
    broken = parsed.filter(F.col(f"p.{block}.time").isNull() & F.get_json_object("payload", "$").isNull()).select(
        "response_id", "kind", F.lit("unreadable JSON").alias("reason"))
    series = parsed.filter(F.col(f"p.{block}.time").isNotNull())
    n = F.size(F.col(f"p.{block}.time"))
    short = F.lit(False)
    for v in variables:
        short = short | (F.coalesce(F.size(F.col(f"p.{block}.{v}")), F.lit(-1)) < n)
    series = series.withColumn("_short", short)
    bad = series.filter("_short").select("response_id", "kind",
                                         F.lit("value array shorter than time").alias("reason"))
    good = series.filter(~F.col("_short"))
    exploded = good.select(
        "response_id", "location_id", "kind", "extracted_at", "p",
        F.posexplode(F.col(f"p.{block}.time")).alias("_i", time_name))
    # the rows stay; whoever needs their date leaves them out
    undated = exploded.filter(to_day(time_name).isNull()).select("response_id", "kind", F.lit("unreadable time").alias("reason"))
    bad = bad.union(broken).union(undated.distinct())
    names = dim.select("location_id", "city_name", "country_code")
    rows = exploded.join(names, "location_id", "left").select(
        F.col("kind").alias("source_name"), "extracted_at", "location_id", "city_name",
        "country_code", time_name, F.col("p.latitude").alias("latitude"),
        F.col("p.longitude").alias("longitude"), F.col("p.timezone").alias("timezone"),
        *[F.get(F.col(f"p.{block}.{v}"), F.col("_i")).alias(v) for v in variables])
    return rows, bad


def parse_daily(responses: DataFrame, dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recent-weather and forecast responses to one row per location, day and extraction."""
    return _parse_series(responses, ["recent_weather", "forecast"], "daily", DAILY_VARIABLES,
                         "date", dim)


def parse_hourly(responses: DataFrame, dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Air-quality responses to one row per location, hour and extraction."""
    return _parse_series(responses, ["air_quality"], "hourly", HOURLY_VARIABLES, "timestamp", dim)


def weather_daily_staging(daily_rows: DataFrame) -> DataFrame:
    """Recent weather, typed, one row per (location, day): the latest extraction wins."""
    recent = daily_rows.filter(F.col("source_name") == "recent_weather").withColumn(
        "date", to_day("date")).filter("date is not null")
    latest = latest_per_key(recent.select("location_id", "date", "extracted_at", "city_name",
                                          "country_code", *DAILY_VARIABLES),
                            ["location_id", "date"], "extracted_at")
    return latest.select("location_id", "city_name", "country_code", "date", "extracted_at",
                         *DAILY_VARIABLES)


def weather_staging(rows: DataFrame, kind: str) -> DataFrame:
    """Typed, deduplicated rows of one flattened dataset at its own grain.

    ``locations``: one row per location (latest extract); ``recent_weather``:
    one row per (location, day), latest extraction; ``forecast``: one row per
    (location, day, extraction), exact repeats once; ``air_quality``: one row
    per (location, local hour), latest extraction, with the hour as a
    timestamp.
    """
    if kind == "locations":
        return dim_location(rows)
    if kind == "recent_weather":
        return weather_daily_staging(rows)
    if kind == "forecast":
        fc = rows.filter(F.col("source_name") == "forecast").withColumn("date", to_day("date")).filter("date is not null")
        return fc.dropDuplicates().select("location_id", "city_name", "country_code", "date",
                                          "extracted_at", *DAILY_VARIABLES)
    if kind == "air_quality":
        latest = latest_per_key(rows, ["location_id", "timestamp"], "extracted_at")
        return latest.withColumn("hour", F.try_to_timestamp("timestamp", F.lit("yyyy-MM-dd'T'HH:mm"))).select(
            "location_id", "city_name", "country_code", "hour", "extracted_at", *HOURLY_VARIABLES)
    raise ValueError(f"unknown kind {kind!r}")


def air_quality_daily(hourly_rows: DataFrame, poor_aqi: float = 60) -> DataFrame:
    """Per location and local day: pollutant means, mean and max AQI, poor-air hours."""
    latest = latest_per_key(hourly_rows.filter(to_day("timestamp").isNotNull()).select("location_id", "timestamp", "extracted_at",
                                               *HOURLY_VARIABLES),
                            ["location_id", "timestamp"], "extracted_at")
    aqi = F.col("european_aqi")
    return latest.groupBy("location_id", to_day("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.avg(v).alias(v) for v in HOURLY_VARIABLES[:-1]],
        F.avg(aqi).alias("mean_aqi"), F.max(aqi).alias("max_aqi"),
        F.count_if(aqi >= poor_aqi).alias("poor_hours"))


def city_weather_day(staging: DataFrame, air_daily: DataFrame) -> DataFrame:
    """City-day weather with that day's air quality (NULL when none)."""
    air = air_daily.select("location_id", "date", "mean_aqi", "max_aqi", "poor_hours")
    return staging.join(air, ["location_id", "date"], "left").select(
        "location_id", "city_name", "country_code", "date", *DAILY_VARIABLES, "mean_aqi", "max_aqi",
        "poor_hours")


def _at_least(col: str, limit: float):
    return F.coalesce(F.col(col) >= F.lit(limit), F.lit(False))


def weather_flags(city_day: DataFrame, rain_mm: float = 1, hot_c: float = 30, wind_kmh: float = 30,
                  aqi: float = 60) -> DataFrame:
    """Rainy, hot, windy and polluted flags per city-day (never NULL)."""
    return city_day.select(
        "location_id", "date", _at_least("precipitation_sum", rain_mm).alias("is_rainy"),
        _at_least("temperature_2m_max", hot_c).alias("is_hot"),
        _at_least("wind_speed_10m_max", wind_kmh).alias("is_windy"),
        _at_least("mean_aqi", aqi).alias("is_polluted"))


def _with_flags(city_day: DataFrame, **thresholds) -> DataFrame:
    return city_day.join(weather_flags(city_day, **thresholds), ["location_id", "date"])


def city_weather_summary(city_day: DataFrame, by_month: bool = False) -> DataFrame:
    """Mean temperature and flagged-day counts per city (and month)."""
    f = _with_flags(city_day)
    month = F.date_format("date", "yyyy-MM") if by_month else F.lit(None).cast("string")
    return f.groupBy("location_id", month.alias("month")).agg(
        F.max("city_name").alias("city_name"),
        F.count(F.lit(1)).alias("days"), F.avg("temperature_2m_mean").alias("avg_temperature"),
        F.count_if("is_rainy").alias("rainy_days"), F.count_if("is_hot").alias("hot_days"),
        F.count_if("is_windy").alias("windy_days"), F.count_if("is_polluted").alias("polluted_days"))


def city_comfort_index(city_day: DataFrame, low_c: float = 18, high_c: float = 26) -> DataFrame:
    """Cities ranked by share of days with no flag and a mean temperature in range.

    The ranking runs over one row per location; the number of locations is
    bounded by geography, so the ranking window is small.
    """
    f = _with_flags(city_day)
    t = F.col("temperature_2m_mean")
    comfy = (~F.col("is_rainy") & ~F.col("is_hot") & ~F.col("is_windy") & ~F.col("is_polluted")
             & t.between(low_c, high_c))
    per_city = f.groupBy("location_id").agg(
        F.max("city_name").alias("city_name"), F.count(F.lit(1)).alias("days"),
        F.count_if(F.coalesce(comfy, F.lit(False))).alias("comfortable_days"))
    share = per_city.withColumn("comfort_share", F.col("comfortable_days") / F.col("days"))
    return share.withColumn("comfort_rank", F.rank().over(Window.orderBy(F.col("comfort_share").desc())))


RISK_THRESHOLDS = {"heavy_rain_mm": 20.0, "high_wind_kmh": 50.0, "extreme_heat_c": 35.0}


def _risk_columns(heavy_rain_mm: float = 20, high_wind_kmh: float = 50, extreme_heat_c: float = 35):
    return {
        "_rain": _at_least("precipitation_sum", heavy_rain_mm),
        "_wind": _at_least("wind_speed_10m_max", high_wind_kmh),
        "_heat": _at_least("temperature_2m_max", extreme_heat_c),
    }


def risk_days(city_day: DataFrame, **thresholds) -> DataFrame:
    """City-days with the three risk conditions, the polluted flag and ``risky``."""
    f = _with_flags(city_day).withColumns(_risk_columns(**thresholds))
    return f.withColumn("risky", F.col("_rain") | F.col("_wind") | F.col("_heat") | F.col("is_polluted"))


def weather_risk(city_day: DataFrame, **thresholds) -> DataFrame:
    """Heavy-rain, high-wind and extreme-heat days, poor-air hours and share of risky days."""
    r = risk_days(city_day, **thresholds)
    agg = r.groupBy("location_id").agg(
        F.max("city_name").alias("city_name"), F.count(F.lit(1)).alias("days"),
        F.count_if("_rain").alias("heavy_rain_days"), F.count_if("_wind").alias("high_wind_days"),
        F.count_if("_heat").alias("extreme_heat_days"),
        F.coalesce(F.sum("poor_hours"), F.lit(0)).cast("bigint").alias("poor_air_hours"),
        F.count_if("risky").alias("risky_days"))
    return agg.withColumn("risky_day_share", F.col("risky_days") / F.col("days"))


def longest_risk_streak(city_day: DataFrame, **thresholds) -> DataFrame:
    """Longest run of consecutive risky dates per location (a missing date ends a run).

    Consecutive dates share ``date - row_number`` within a location; each
    location's window holds at most one row per calendar day.
    """
    r = risk_days(city_day, **thresholds).filter("risky").select("location_id", "date")
    w = Window.partitionBy("location_id").orderBy("date")
    runs = r.withColumn("_grp", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    streaks = runs.groupBy("location_id", "_grp").agg(
        F.count(F.lit(1)).alias("len"), F.min("date").alias("start"), F.max("date").alias("end"))
    best = streaks.groupBy("location_id").agg(
        F.max_by(F.struct("len", "start", "end"), F.struct(F.col("len"), F.negative(F.unix_date("start"))))
        .alias("b"))
    locs = city_day.select("location_id").distinct()
    j = locs.join(best, "location_id", "left")
    return j.select("location_id", F.coalesce(F.col("b.len"), F.lit(0)).cast("bigint").alias("longest_streak"),
                    F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"))


def extreme_city_days(city_day: DataFrame, n: int = 10, **thresholds) -> DataFrame:
    """City-days with the most simultaneous risk conditions."""
    r = risk_days(city_day, **thresholds)
    flags = (F.col("_rain").cast("int") + F.col("_wind").cast("int") + F.col("_heat").cast("int")
             + F.col("is_polluted").cast("int"))
    return (r.select("location_id", "city_name", "date", flags.alias("risk_flags"), "precipitation_sum",
                     "wind_speed_10m_max", "temperature_2m_max", "mean_aqi")
            .orderBy(F.col("risk_flags").desc(), F.col("date").asc(), F.col("location_id").asc()).limit(n))


def forecast_accuracy(daily_rows: DataFrame, staging: DataFrame, rain_mm: float = 1) -> DataFrame:
    """Each forecast against the observed day: horizon, errors and missed rain."""
    fc = (daily_rows.filter(F.col("source_name") == "forecast")
          .select("location_id", to_day("date").alias("date"), "extracted_at",
                  F.col("temperature_2m_max").alias("forecast_temp_max"),
                  F.col("precipitation_sum").alias("forecast_precipitation"))
          .dropDuplicates())
    act = staging.select("location_id", "date", F.col("temperature_2m_max").alias("actual_temp_max"),
                         F.col("precipitation_sum").alias("actual_precipitation"))
    j = fc.join(act, ["location_id", "date"])
    return j.select(
        "location_id", "date", "extracted_at",
        F.datediff(F.col("date"), F.to_date("extracted_at")).alias("horizon_days"),
        "forecast_temp_max", "actual_temp_max",
        (F.col("forecast_temp_max") - F.col("actual_temp_max")).alias("temp_max_error"),
        "forecast_precipitation", "actual_precipitation",
        (F.col("forecast_precipitation") - F.col("actual_precipitation")).alias("precipitation_error"),
        F.coalesce((F.col("actual_precipitation") >= rain_mm) & (F.col("forecast_precipitation") < rain_mm),
                   F.lit(False)).alias("missed_rain"))


def forecast_error_summary(accuracy: DataFrame, by: str = "horizon") -> DataFrame:
    """Mean and worst absolute errors and missed-rain count per horizon, location or month."""
    groups = {"horizon": F.col("horizon_days").cast("string"),
              "location": F.col("location_id").cast("string"),
              "month": F.date_format("date", "yyyy-MM")}
    if by not in groups:
        raise ValueError(f"unknown grouping {by!r}: use horizon, location or month")
    return accuracy.groupBy(groups[by].alias("group_value")).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs("temp_max_error")).alias("mean_abs_temp_error"),
        F.max(F.abs("temp_max_error")).alias("max_abs_temp_error"),
        F.avg(F.abs("precipitation_error")).alias("mean_abs_precipitation_error"),
        F.count_if("missed_rain").alias("missed_rain_count"))
