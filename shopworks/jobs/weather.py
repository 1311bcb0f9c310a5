"""Weather jobs over the stored weather-service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.jobs.common import publish, raw, table_path
from shopworks.plans import weather as P
from shopworks.sources.sinks import export_csv, write_table


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw(spark, source_dir).weather_responses


def _dim(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, _ = P.parse_locations(_responses(spark, source_dir))
    return P.dim_location(rows)


def _daily_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, _ = P.parse_daily(_responses(spark, source_dir), _dim(spark, source_dir))
    return rows


def _hourly_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, _ = P.parse_hourly(_responses(spark, source_dir), _dim(spark, source_dir))
    return rows


def _quarantine(spark: SparkSession, source_dir: str, name: str, bad: DataFrame) -> None:
    write_table(bad, table_path(spark, source_dir, f"quarantine_{name}"))


def weather_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location rows from geocoding responses; responses without a result are quarantined."""
    rows, bad = P.parse_locations(_responses(spark, source_dir))
    _quarantine(spark, source_dir, "weather_locations", bad)
    return publish(rows, spark, source_dir, "weather_locations")


def weather_daily_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather and forecast rows; responses with short arrays are quarantined."""
    rows, bad = P.parse_daily(_responses(spark, source_dir), _dim(spark, source_dir))
    _quarantine(spark, source_dir, "weather_daily_rows", bad)
    return publish(rows, spark, source_dir, "weather_daily_rows")


def air_quality_hourly_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly air-quality rows; responses with short arrays are quarantined."""
    rows, bad = P.parse_hourly(_responses(spark, source_dir), _dim(spark, source_dir))
    _quarantine(spark, source_dir, "air_quality_hourly_rows", bad)
    return publish(rows, spark, source_dir, "air_quality_hourly_rows")


def weather_extract_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the four flattened datasets as headed CSV folders; report each row count."""
    daily = _daily_rows(spark, source_dir)
    datasets = {
        "raw_locations": P.parse_locations(_responses(spark, source_dir))[0],
        "raw_weather_daily": daily.filter(F.col("source_name") == "recent_weather"),
        "raw_forecast_daily": daily.filter(F.col("source_name") == "forecast"),
        "raw_air_quality_hourly": _hourly_rows(spark, source_dir),
    }
    counts = []
    for name, df in datasets.items():
        path = table_path(spark, source_dir, f"exports/{name}")
        export_csv(df, path)
        counts.append((name, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


def weather_daily_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed recent weather, one row per location and day, published."""
    return publish(P.weather_daily_staging(_daily_rows(spark, source_dir)), spark, source_dir,
                   "weather_daily_staging")


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension from the latest geocoding extracts, published."""
    return publish(_dim(spark, source_dir), spark, source_dir, "dim_location")


def air_quality_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """City-day air quality, published."""
    return publish(P.air_quality_daily(_hourly_rows(spark, source_dir)), spark, source_dir,
                   "air_quality_daily")


def _city_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.city_weather_day(P.weather_daily_staging(_daily_rows(spark, source_dir)),
                              P.air_quality_daily(_hourly_rows(spark, source_dir)))


def city_weather_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """City-day weather fact with air quality, published."""
    return publish(_city_day(spark, source_dir), spark, source_dir, "city_weather_day")


def weather_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rainy, hot, windy and polluted flags per city-day."""
    return P.weather_flags(_city_day(spark, source_dir))


def city_weather_summary(spark: SparkSession, source_dir: str, by_month: bool = False) -> DataFrame:
    """Per-city temperature and flagged-day counts."""
    return P.city_weather_summary(_city_day(spark, source_dir), by_month)


def city_comfort_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities ranked by share of comfortable days."""
    return P.city_comfort_index(_city_day(spark, source_dir))


def weather_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-city risk-day counts and share."""
    return P.weather_risk(_city_day(spark, source_dir))


def longest_risk_streak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest run of risky days per city."""
    return P.longest_risk_streak(_city_day(spark, source_dir))


def extreme_city_days(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """City-days with the most risk conditions."""
    return P.extreme_city_days(_city_day(spark, source_dir), n)


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts compared with observed weather, published."""
    daily = _daily_rows(spark, source_dir)
    df = P.forecast_accuracy(daily, P.weather_daily_staging(daily))
    return publish(df, spark, source_dir, "forecast_accuracy")


def forecast_error_summary(spark: SparkSession, source_dir: str, by: str = "horizon") -> DataFrame:
    """Forecast errors summarised by horizon, location or month."""
    daily = _daily_rows(spark, source_dir)
    return P.forecast_error_summary(P.forecast_accuracy(daily, P.weather_daily_staging(daily)), by)
