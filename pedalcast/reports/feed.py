"""Audits of data quality issues in the trip feed and their effect on demand counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, trunc

from pedalcast.functions.clock import format_month
from pedalcast.functions.parsing import parse_station_id
from pedalcast.operators.cleaning import filter_valid_trips
from pedalcast.schemas import LOCATION_COL


def summarize_merged_stations(trips: DataFrame) -> DataFrame:
    """Count the stations whose ids round to each location and identify the busiest one."""
    station = parse_station_id(col("start_station_id")).alias("station")
    station_sort_key = struct(-col("trips"), "station")
    return (
        filter_valid_trips(trips)
        .groupBy(LOCATION_COL, station)
        .agg(count("*").alias("trips"))
        .groupBy(LOCATION_COL)
        .agg(
            F.sum("trips").alias("rides"),
            count("*").alias("n_stations"),
            min_by("station", station_sort_key).alias("main_station"),
            F.max("trips").alias("main_rides"),
        )
        .withColumn("main_share", col("main_rides") / col("rides"))
    )


def compute_delivery_completeness(trips: DataFrame) -> DataFrame:
    """Count valid trips per start month and delivery, with the cumulative share received.

    This shows how long to wait for late-arriving data before a month's counts are reliable.
    """
    month_window = Window.partitionBy("start_month")
    cumulative_rides = F.sum("rides").over(month_window.orderBy("archive_month"))
    return (
        filter_valid_trips(trips)
        .groupBy(
            trunc(col("start_time").cast("date"), "month").alias("month"),
            "archive_month",
        )
        .agg(count("*").alias("rides"))
        .select(format_month("month").alias("start_month"), "archive_month", "rides")
        .withColumn("share_known", cumulative_rides / F.sum("rides").over(month_window))
    )


def find_duplicate_rides(trips: DataFrame) -> DataFrame:
    """Find ride ids that are counted as demand more than once.

    ``copies`` counts valid rows and ``versions`` counts distinct location and time combinations.
    One version means a redelivery; more mean the feed corrected a ride without retracting it.
    """
    return (
        filter_valid_trips(trips.filter(col("ride_id").isNotNull()))
        .groupBy("ride_id", LOCATION_COL, "start_time", "end_time")
        .count()
        .groupBy("ride_id")
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
        .filter(col("copies") > 1)
    )
