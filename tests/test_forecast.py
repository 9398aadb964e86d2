"""The demand forecast: what it knows, and its error on weeks it has not seen."""

import datetime as dt

from brightlake.plans.forecast import demand_forecast_job, weeks_ahead


def test_features_use_only_days_up_to_the_forecast(spark):
    start = dt.date(2026, 3, 1)
    demand = spark.createDataFrame([("toys", start + dt.timedelta(i), float(i), 2.0 * i) for i in range(16)], "category string, day date, units double, views double")
    rows = {(r.made_on.day, r.day.day): r for r in weeks_ahead(demand).collect()}
    r = rows[8, 10]
    assert (r.mean_7, r.mean_14, r.mean_all, r.views_7, r.week_before, r.units) == (4.0, 3.5, 3.5, 8.0, 2.0, 9.0)
    assert rows[16, 23].units is None and rows[16, 23].week_before == 15.0


def test_held_out_error_is_below_that_of_the_same_weekday_last_week(spark, data_root):
    rows = demand_forecast_job(spark, f"{data_root}/sf0.1").collect()
    assert len({r.category for r in rows}) * 7 == len(rows) and min(r.forecast for r in rows) >= 0
    assert rows[0].mean_error < 0.9 * rows[0].plain_error, rows[0]
