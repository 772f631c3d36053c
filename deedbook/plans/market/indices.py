"""Price indices that control for changes in the mix of properties sold."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, ln, product, struct, when

from deedbook.functions.keys import has_usable_outcode
from deedbook.functions.prices import to_decimal
from deedbook.operators.regression import fit_additive_effects
from deedbook.plans.market.resales import with_previous_sale
from deedbook.sources.scratch import materialise


def compute_laspeyres_index(sales: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres index per county, stratified by district and property type.

    Each link prices the previous year's basket of sales at the current year's mean prices.
    """
    stratum_window = Window.partitionBy("county", "district", "ptype").orderBy(
        "sale_year"
    )
    baskets = (
        sales.groupBy("county", "district", "ptype", "sale_year")
        .agg(
            count("*").alias("sales"), F.sum(to_decimal()).cast("double").alias("value")
        )
        .withColumn(
            "earlier", lag(struct("sale_year", "sales", "value")).over(stratum_window)
        )
        .groupBy("county", "sale_year", col("earlier.sale_year").alias("year"))
        .agg(
            count("*").alias("strata"),
            expr("sum(earlier.sales * value / sales) / sum(earlier.value) AS factor"),
        )
        .groupBy("county", "sale_year")
        .agg(F.max(struct("year", "strata", "factor")).alias("basket"))
    )
    # Exclude strata with no sales in the county's previous year from the basket.
    county_window = Window.partitionBy("county").orderBy("sale_year")
    is_linked = col("basket.year") == lag("sale_year").over(county_window)
    return baskets.select(
        "county",
        "sale_year",
        when(is_linked, col("basket.strata")).otherwise(0).alias("shared_strata"),
        when(is_linked, col("basket.factor")).otherwise(1.0).alias("link_factor"),
    ).withColumn("price_index", 100 * product("link_factor").over(county_window))


def compute_repeat_sales_index(
    sales: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Compute the Bailey, Muth and Nourse (1963) repeat-sales index per county (first year = 100).

    Spark aggregates the resales to one row per county and pair of years. These are sufficient
    statistics for least squares, and the date range limits any county to under 20,000 rows.
    """

    def fit_county_index(year_pairs: pd.DataFrame) -> pd.DataFrame:
        years = np.union1d(year_pairs["bought"], year_pairs["sold"])
        indices = np.searchsorted(years, year_pairs["sold"]), np.searchsorted(
            years, year_pairs["bought"]
        )
        pair_counts, log_returns = np.zeros((2, len(years), len(years)))
        pair_counts[indices], log_returns[indices] = (
            year_pairs["pairs"],
            year_pairs["gain"],
        )
        pair_counts = pair_counts + pair_counts.T
        log_returns = log_returns - log_returns.T

        is_connected = np.arange(len(years)) == 0
        for _ in years:
            is_connected |= pair_counts[is_connected].any(axis=0)
        unknowns = np.flatnonzero(is_connected)[1:]
        laplacian = np.diag(pair_counts.sum(axis=1)) - pair_counts
        log_index = np.where(is_connected, 0.0, np.nan)
        log_index[unknowns] = np.linalg.solve(
            laplacian[np.ix_(unknowns, unknowns)], log_returns.sum(axis=1)[unknowns]
        )
        return pd.DataFrame(
            {
                "county": year_pairs["county"].iloc[0],
                "sale_year": years,
                "pair_count": pair_counts.sum(axis=1).astype("int64"),
                "price_index": 100 * np.exp(log_index),
            }
        )

    return (
        with_previous_sale(sales, "county", "price", like=like)
        .selectExpr(
            "county",
            "year(previous.sale_date) AS bought",
            "year(sale_date) AS sold",
            "ln(price / previous.price) AS gain",
        )
        .where("bought < sold")
        .groupBy("county", "bought", "sold")
        .agg(count("*").alias("pairs"), F.sum("gain").alias("gain"))
        .groupBy("county")
        .applyInPandas(
            fit_county_index,
            "county STRING, sale_year INT, pair_count BIGINT, price_index DOUBLE",
        )
    )


def fit_log_price_model(sales: DataFrame) -> DataFrame:
    """Fit log price to additive outcode, year and type effects; return observed and fitted prices."""
    group_stats = materialise(
        sales.where(has_usable_outcode())
        .groupBy("outcode", "sale_year", "ptype")
        .agg(count("*").alias("weight"), avg(ln("price")).alias("mean"))
    )
    return fit_additive_effects(
        group_stats, "outcode", ["sale_year", "ptype"]
    ).selectExpr(
        "outcode",
        "sale_year",
        "ptype",
        "weight AS sale_count",
        "exp(mean) AS observed_price",
        "exp(fitted) AS fitted_price",
    )
