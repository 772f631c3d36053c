"""Forecast a year of monthly sales per district.

Monthly counts for a single district are too noisy to estimate seasonality, so the forecast
distributes each district's annual level over a seasonal profile shared by all districts.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, make_date, sequence

from deedbook.sources.scratch import materialise

# Exponential decay factors: the weight of each year relative to the following year.
_SHARE_DECAY = 0.7
_SEASONAL_DECAY = 0.9


def _estimate_national_pattern(history: DataFrame) -> tuple[list[float], float, float]:
    """Return monthly shares, last year's share of the decay-weighted total, and expected growth.

    Collects one total per calendar month to the driver, so at most 2,400 rows.
    """
    monthly_totals = history.groupBy("age", "month").sum("count").collect()
    counts_by_age = np.zeros((max([4, *(age + 1 for age, _, _ in monthly_totals)]), 12))
    for age, month, count in monthly_totals:
        counts_by_age[age, month - 1] = count
    ages = np.arange(len(counts_by_age))
    yearly_totals = counts_by_age.sum(axis=1)
    seasonal_weights = _SEASONAL_DECAY**ages @ counts_by_age + 1
    # Damp the mean growth of the last three years by half, since volume trends fade quickly.
    growth = (
        (yearly_totals[0] / yearly_totals[3]) ** (0.5 / 3) if yearly_totals[3] else 1.0
    )
    return (
        (seasonal_weights / seasonal_weights.sum()).tolist(),
        float(yearly_totals[0] / (_SHARE_DECAY**ages @ yearly_totals or 1)),
        float(np.clip(growth, 0.9, 1.1)),
    )


def forecast_volumes(sales: DataFrame, year: int) -> DataFrame:
    """Return actual, prior-year and forecast sale counts per district and month of `year`.

    The forecast uses only earlier years. A district's level follows its long-run share of national
    volume, but shifts towards last year's count when that deviates significantly, for example
    after a boundary change.
    """
    age = year - 1 - col("sale_year")
    counts = materialise(
        sales.filter(col("sale_year") <= year)
        .groupBy("district", age.alias("age"), F.month("sale_date").alias("month"))
        .count()
    )
    history = counts.filter("age >= 0")
    monthly_shares, last_year_share, growth = _estimate_national_pattern(history)
    levels = (
        history.groupBy("district")
        .agg(
            expr("sum(IF(age = 0, count, 0)) AS recent"),
            (last_year_share * F.sum(F.pow(_SHARE_DECAY, "age") * col("count"))).alias(
                "usual"
            ),
        )
        .withColumn(
            "surprise", expr("pow(recent - usual, 2) / greatest(recent, usual, 1)")
        )
        .selectExpr(
            "district", "usual + (recent - usual) * surprise / (surprise + 4) AS level"
        )
    )
    observed = (
        counts.filter("age <= 0")
        .groupBy("district", "month")
        .agg(
            expr("sum(IF(age = -1, count, 0)) AS actual_count"),
            expr("sum(IF(age = 0, count, 0)) AS naive_count"),
        )
    )
    return (
        levels.withColumn("month", explode(sequence(lit(1), lit(12))))
        .join(observed, ["district", "month"], "left")
        .fillna(0, ["actual_count", "naive_count"])
        .select(
            "district",
            make_date(lit(year), "month", lit(1)).alias("sale_month"),
            "actual_count",
            "naive_count",
            (col("level") * growth * lit(monthly_shares)[col("month") - 1]).alias(
                "forecast_count"
            ),
        )
    )
