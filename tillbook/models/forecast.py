"""Top-down forecast of daily sales counts per vendor.

Most vendors have too few sales to estimate their own trend or weekly seasonality. Both are fitted
to the daily total across vendors, which is then allocated by each vendor's recent share.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.functions.missing import all_not_null
from tillbook.sources.scratch import materialize

HORIZON_DAYS = 14
_HALF_LIFE_DAYS = 90


def count_daily_sales(sales: DataFrame) -> DataFrame:
    """Count distinct sales per `vendor_id` and `sale_day` as `actual_sales`."""
    return (
        sales.withColumn("sale_day", parse_date("sale_date"))
        .filter(all_not_null("sale_id", "vendor_id", "sale_day"))
        .groupBy("vendor_id", "sale_day")
        .agg(F.count_distinct("sale_id").alias("actual_sales"))
    )


def forecast(
    counts: DataFrame, cutoff_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return daily `forecast_sales` per vendor after `cutoff_date`, using counts up to that date."""
    history = counts.withColumn(
        "age", F.date_diff(F.lit(cutoff_date), "sale_day")
    ).filter("age >= 0")
    totals_by_age = dict(history.groupBy("age").agg(F.sum("actual_sales")).collect())
    totals = np.zeros(max(totals_by_age, default=0) + 1)
    totals[list(totals_by_age)] = list(totals_by_age.values())
    weights = 0.5 ** (np.arange(len(totals)) / _HALF_LIFE_DAYS)

    weighted_sales = F.sum(
        F.col("actual_sales") * F.pow(0.5, F.col("age") / _HALF_LIFE_DAYS)
    )
    shares = history.groupBy("vendor_id").agg(
        (weighted_sales / (float(totals @ weights) or 1.0)).alias("share")
    )
    daily_forecasts = (
        F.struct(
            F.lit(cutoff_date + timedelta(days_ahead)).alias("sale_day"),
            (F.col("share") * float(total)).alias("forecast_sales"),
        )
        for days_ahead, total in enumerate(
            _extrapolate_totals(totals, weights, horizon), start=1
        )
    )
    return shares.select("vendor_id", F.inline(F.array(*daily_forecasts)))


def backtest(
    sales: DataFrame, cutoff_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the forecast as of `cutoff_date` alongside the actual sales counts."""
    counts = materialize(count_daily_sales(sales))
    comparison = forecast(counts, cutoff_date, horizon).join(
        counts, ["vendor_id", "sale_day"], "left"
    )
    return comparison.fillna({"actual_sales": 0}).select(
        *counts.columns, "forecast_sales"
    )


def _extrapolate_totals(
    totals: np.ndarray, weights: np.ndarray, horizon: int
) -> np.ndarray:
    """Extrapolate daily totals (newest first) as a linear trend times a day-of-week factor."""
    num_weeks = len(totals) // 7
    if num_weeks < 2:
        return np.full(horizon, np.average(totals, weights=weights))
    by_week = totals[: num_weeks * 7].reshape(num_weeks, 7)
    week_weights = weights[: num_weeks * 7 : 7]
    midpoint_ages = np.arange(num_weeks) * 7 + 3
    trend = np.polyfit(
        midpoint_ages, by_week.mean(axis=1), deg=1, w=np.sqrt(week_weights)
    )
    seasonality = week_weights @ by_week
    ages = -np.arange(1, horizon + 1)
    return (
        np.polyval(trend, ages).clip(min=0)
        * seasonality[ages % 7]
        / (seasonality.mean() or 1.0)
    )
