"""Units that each product category will sell in the coming week, for stock planning.

A linear model learns from every past day how the units of the seven days
after it follow from sales and product views up to it.  To know its error, the
forecast is first made for past weeks, each time from a model that has not seen
them, and compared with the plain guess that a day sells what the same weekday
sold the week before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.functions.text import clean_category
from brightlake.plans.sales import sales_facts
from brightlake.plans.silver import silver_events
from brightlake.session import read_source, shared_root

HORIZON = 7
#: Past weeks for which the forecast is tried out.
TRIALS = 2
FEATURES = ["mean_7", "mean_14", "mean_all", "week_before", "views_7"]


def daily_demand(facts: DataFrame, events: DataFrame, products: DataFrame) -> DataFrame:
    """``category, day, units, views`` for every category and every day from the first sale to the last, zeros included."""
    sold = (facts.filter("category IS NOT NULL AND order_date IS NOT NULL").groupBy("category", F.col("order_date").alias("day"))
            .agg(F.sum("quantity").cast("double").alias("units")).checkpoint())
    seen = (events.filter(F.col("event_type") == "product_view").groupBy("product_id", F.col("event_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("views")).join(products.select("product_id", clean_category(F.col("category")).alias("category")), "product_id")
            .groupBy("category", "day").agg(F.sum("views").cast("double").alias("views")))
    first, last = sold.agg(F.min("day"), F.max("day")).first()
    days = sold.select("category").distinct().select("category", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    return days.join(sold, ["category", "day"], "left").join(seen, ["category", "day"], "left").fillna(0.0, ["units", "views"])


def weeks_ahead(demand: DataFrame) -> DataFrame:
    """For every category, day ``made_on`` and day of the week after it: features known on ``made_on``, and the units sold, if known."""
    w = Window.partitionBy("category").orderBy("day")
    mean = lambda c, days: F.avg(c).over(w.rowsBetween(1 - days, 0))
    ahead = F.array(*[F.struct(F.lit(h).alias("h"), F.lead("units", h).over(w).alias("units"),
                               F.lag("units", HORIZON - h).over(w).alias("week_before")) for h in range(1, HORIZON + 1)])
    rows = demand.select("category", F.col("day").alias("made_on"), mean("units", 7).alias("mean_7"), mean("units", 14).alias("mean_14"),
                         mean("units", 10_000).alias("mean_all"), mean("views", 7).alias("views_7"), ahead.alias("ahead"))
    rows = rows.withColumn("a", F.explode("ahead")).drop("ahead")
    return (rows.select("*", F.date_add("made_on", F.col("a.h")).alias("day"), "a.units", "a.week_before").drop("a")
            .filter(F.col("week_before").isNotNull()))


def _forecast(rows: DataFrame, made_on: Column) -> DataFrame:
    """The week after ``made_on``, by a model of the units sold up to that day."""
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LinearRegression(labelCol="units", regParam=0.1, standardization=True)])
    fitted = model.fit(rows.filter((F.col("day") <= made_on) & F.col("units").isNotNull()))
    return fitted.transform(rows.filter(F.col("made_on") == made_on)).withColumn("forecast", F.greatest("prediction", F.lit(0.0)))


def demand_forecast(demand: DataFrame) -> DataFrame:
    """``category, day, forecast`` for the week after the last day of ``demand``.

    ``mean_error`` and ``plain_error`` are the mean absolute errors of the model
    and of the plain guess over all categories in the last ``TRIALS`` weeks.
    """
    shared_root(demand.sparkSession)
    rows = weeks_ahead(demand).checkpoint()
    last = rows.agg(F.max("made_on")).first()[0]
    trials = [_forecast(rows, F.date_sub(F.lit(last), HORIZON * n)) for n in range(1, TRIALS + 1)]
    errors = reduce(DataFrame.unionByName, trials).agg(
        F.avg(F.abs(F.col("forecast") - F.col("units"))).alias("mean_error"),
        F.avg(F.abs(F.col("week_before") - F.col("units"))).alias("plain_error")).first()
    return _forecast(rows, F.lit(last)).select("category", "day", "forecast", F.lit(errors.mean_error).alias("mean_error"),
                                               F.lit(errors.plain_error).alias("plain_error"))


def demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand_forecast(daily_demand(sales_facts(spark, source_dir), silver_events(spark, source_dir), read_source(spark, source_dir, "products")))
