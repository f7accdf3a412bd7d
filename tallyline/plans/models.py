"""Queries that fit models to the stock readings and the prose corpus."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.inventory.forecast import forecast_window_means, fit_stock_trends
from tallyline.inventory.shapes import (
    cluster_seasonal_profiles,
    compute_seasonal_profiles,
)
from tallyline.inventory.smoothing import fit_smoothing_weights
from tallyline.plans import sql
from tallyline.sources.tables import read_table
from tallyline.text import vocabulary
from tallyline.text.topics import learn_topics

FORECAST_FROM = datetime(2024, 11, 13)


def stock_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear regression slope of each item's quantity over time."""
    return fit_stock_trends(read_table(spark, data_dir, "stock_readings"))


STOCK_TREND_SQL = f"""
WITH {sql.USABLE_CTE}, timed AS (
    SELECT item_id, qty, epoch_us(event_time - min(event_time) OVER (PARTITION BY item_id)) / 86400e6 AS days
    FROM usable
    WHERE received_at <= event_time + INTERVAL 365 DAY
)
SELECT item_id, count(*) AS n_readings, {sql.MEAN_QTY} AS mean_qty,
       CASE WHEN max(days) = 0 THEN NULL
            WHEN abs(regr_slope(qty, days)) < 1e-9 THEN 0
            ELSE regr_slope(qty, days)
       END AS slope_per_day
FROM timed
GROUP BY item_id
"""


def fit_smoothing_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's best smoothing weight from 0.1 to 0.9, with its loss and the baseline loss at 0.5."""
    return fit_smoothing_weights(read_table(spark, data_dir, "stock_readings"))


def forecast_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's forecast and actual mean stock for the 30 days starting at ``FORECAST_FROM``."""
    return forecast_window_means(
        read_table(spark, data_dir, "stock_readings"), FORECAST_FROM
    )


def stock_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into five clusters by their quarterly stock profiles."""
    return cluster_seasonal_profiles(
        compute_seasonal_profiles(read_table(spark, data_dir, "stock_readings"))
    )


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's centrality in the word adjacency graph of the prose corpus."""
    return vocabulary.word_centrality(read_table(spark, data_dir, "prose_lines"))


def text_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an eight-topic model and return each text's topic distribution with the top ten words per topic."""
    return learn_topics(read_table(spark, data_dir, "prose_lines")).summary()
