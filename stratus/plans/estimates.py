"""Temperatures estimated from neighbouring cities, and forecast for the next day."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.functions.cells import cell_number
from stratus.operators.geo import site_dimension
from stratus.operators.nearest import nearest_places, on_sphere
from stratus.plans.readings import TEMPERATURE_MAX, WIDE_CELLS_SQL, temperature_readings, with_ctes
from stratus.session import scratch_dir
from stratus.sources import tables
from stratus.sources.wide import wide_cells


def neighbour_temperature_estimates(spark: SparkSession, data_dir: str, *, neighbours: int = 5) -> DataFrame:
    """Every city's hourly temperature beside the mean of its nearest cities'.

    A row per city and hour that a file with the city has a line for.
    Neighbours are the nearest of the cities with any reading. Cities without
    coordinates are left out.
    """
    value = cell_number("cell")
    cells = wide_cells(tables.series_lines(spark, data_dir), ["temperature"])
    hourly = cells.groupBy("city", F.col("ts").alias("datetime")).agg(
        F.avg(F.when(value <= TEMPERATURE_MAX, value)).alias("temperature"))
    path = scratch_dir(spark, "hourly-temperatures")
    hourly.write.parquet(path)
    hourly = spark.read.schema(hourly.schema).parquet(path)

    places = on_sphere(site_dimension(tables.sites(spark, data_dir)), "city", "latitude", "longitude")
    measured = hourly.where("temperature is not null").select("city", "datetime", "temperature")
    nearest = nearest_places(places.join(hourly.select("city").distinct(), "city"),
                             places.join(measured.select("city").distinct(), "city"), neighbours)
    around = measured.withColumnRenamed("city", "neighbour").join(nearest, "neighbour").groupBy("city", "datetime").agg(
        F.count(F.lit(1)).cast("int").alias("n_neighbours"), F.avg("temperature").alias("estimate"))
    return hourly.join(places.select("city"), "city", "left_semi").join(around, ["city", "datetime"], "left").select(
        "city", "datetime", "temperature", F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"), "estimate")


NEIGHBOUR_TEMPERATURE_ESTIMATES_SQL = with_ctes(WIDE_CELLS_SQL, """
places AS (SELECT DISTINCT city, radians(latitude) AS la, radians(longitude) AS lo FROM sites),
hourly AS (
  SELECT city, ts AS datetime, avg(CASE WHEN value <= 350 THEN value END) AS temperature
  FROM num_cells WHERE measure = 'temperature' AND city IN (SELECT city FROM places) GROUP BY ALL),
measured AS (SELECT * FROM places WHERE city IN (SELECT city FROM hourly WHERE temperature IS NOT NULL)),
near AS (
  SELECT a.city, b.city AS neighbour FROM places a JOIN measured b ON a.city <> b.city
  QUALIFY row_number() OVER (PARTITION BY a.city ORDER BY
    pow(sin((a.la - b.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((a.lo - b.lo) / 2), 2), b.city) <= 5),
around AS (
  SELECT n.city, h.datetime, count(*) AS n, avg(h.temperature) AS estimate
  FROM near n JOIN hourly h ON h.city = n.neighbour WHERE h.temperature IS NOT NULL GROUP BY ALL)""") + """
SELECT city, datetime, temperature, coalesce(n, 0)::INTEGER AS n_neighbours, estimate
FROM hourly LEFT JOIN around USING (city, datetime)
"""


# What a forecast knows: the last day's change, and how far that day was from the city's usual.
FEATURES = ("change", "excess")


def daily_history(daily: DataFrame) -> DataFrame:
    """``daily`` (city, date, actual) with the mean of the calendar day before,
    ``previous``, and the features that follow from earlier days alone."""
    w = Window.partitionBy("city").orderBy("date")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    on_day = lambda n: F.coalesce(*(F.when(F.lag("date", i).over(w) == F.date_sub("date", n), F.lag("actual", i).over(w)) for i in range(1, n + 1)))
    known = daily.withColumns({"previous": on_day(1), "before": on_day(2), "usual": F.avg("actual").over(earlier)})
    return known.where("previous is not null").select(
        "city", "date", "actual", "previous", F.coalesce(F.col("previous") - F.col("before"), F.lit(0.0)).alias("change"),
        (F.col("previous") - F.col("usual")).alias("excess"))


def fit_next_day(history: DataFrame, path: str) -> None:
    """Fit how the next day differs from the last one, and save the model to ``path``."""
    rows = history.select(*FEATURES, (F.col("actual") - F.col("previous")).alias("step"))
    # One neutral row, so that a history too short to learn from forecasts no change.
    neutral = history.sparkSession.createDataFrame([(0.0, 0.0, 0.0)], rows.schema)
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="step", predictionCol="expected_step", regParam=0.1)]
    Pipeline(stages=stages).fit(rows.unionByName(neutral)).save(path)


def forecast_next_day_temperature(spark: SparkSession, data_dir: str, *, model_path: str | None = None,
                                  test_share: int = 5) -> DataFrame:
    """Forecasts of each city's daily mean temperature beside the truth.

    The latest of every ``test_share`` dates are forecast, by a model that is
    fitted to the dates before, saved to ``model_path`` and loaded again.
    """
    daily = temperature_readings(tables.series_lines(spark, data_dir)).groupBy("city", F.to_date("ts").alias("date")).agg(
        F.avg("value").alias("actual"))
    path = scratch_dir(spark, "daily-temperatures")
    daily.write.parquet(path)
    daily = spark.read.schema(daily.schema).parquet(path)
    dates = daily.select("date").distinct()  # bounded by the calendar
    first_test = dates.orderBy(F.desc("date")).limit(max(dates.count() // test_share, 1)).agg(F.min("date")).first()[0]
    history = daily_history(daily)
    model_path = model_path or scratch_dir(spark, "next-day-model")
    fit_next_day(history.where(F.col("date") < F.lit(first_test)), model_path)
    forecast = PipelineModel.load(model_path).transform(history.where(F.col("date") >= F.lit(first_test)))
    return forecast.select("city", "date", "actual", "previous", (F.col("previous") + F.col("expected_step")).alias("predicted"))
