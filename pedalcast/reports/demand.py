"""How demand behaves: peaks, weekly rhythm, silences, spikes and flows.

All but the autocorrelation work on the sparse hourly counts and account for the empty hours by
arithmetic, so their cost follows the hours with rides rather than locations times hours.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from pedalcast.functions.arrays import posexplode_non_empty
from pedalcast.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    floor_hour,
    to_epoch_hour,
    hour_of_week,
    from_epoch_hour,
    format_month,
)
from pedalcast.functions.parsing import station_location
from pedalcast.operators.cleaning import filter_valid_trips
from pedalcast.operators.ranking import top_n_per_group, with_previous_rank
from pedalcast.operators.series import (
    TOP_LOCATIONS,
    Blocks,
    HourlyDemand,
    build_dense_blocks,
    sum_rides_by_location,
)
from pedalcast.operators.windows import SEASONAL_WEEKS
from pedalcast.runtime import broadcast_if_small, checkpoint_reliably, spread
from pedalcast.schemas import HOUR_COL, LOCATION_COL


def rank_locations_by_month(trips: DataFrame, n: int = TOP_LOCATIONS) -> DataFrame:
    """The ``n`` busiest locations of each start month, their share, and their place a month ago."""
    month = trunc(col("start_time").cast("date"), "month").alias("month")
    monthly = checkpoint_reliably(
        filter_valid_trips(trips)
        .groupBy(month, LOCATION_COL)
        .agg(count("*").alias("rides"))
    )
    totals = monthly.groupBy("month").agg(F.sum("rides").alias("month_rides"))
    leaders = checkpoint_reliably(
        top_n_per_group(monthly, ["month"], [desc("rides"), LOCATION_COL], n, "place")
        .join(totals, "month")
        .withColumn("previous_period", add_months("month", -1))
    )
    return with_previous_rank(leaders, monthly, "month", LOCATION_COL, "rides").select(
        format_month("month").alias("start_month"),
        col("place").cast("long"),
        LOCATION_COL,
        "rides",
        (col("rides") / col("month_rides")).alias("share"),
        "previous_place",
    )


def compute_daily_peaks(demand: HourlyDemand) -> DataFrame:
    """Each location's rides per day, its busiest hour (ties to the earlier) and its share."""
    hourly = demand.counts.withColumn("pickup_date", col(HOUR_COL).cast("date"))
    totals = hourly.groupBy("pickup_date").agg(F.sum("rides").alias("day_rides"))
    # Count and hour packed into one number keep the search for the peak in a hash aggregate.
    last_hour = HOURS_PER_DAY - 1
    peak = F.max(col("rides") * HOURS_PER_DAY + (last_hour - F.hour(HOUR_COL)))
    daily = hourly.groupBy(LOCATION_COL, "pickup_date").agg(
        F.sum("rides").alias("rides"),
        count("*").cast("int").alias("active_hours"),
        (last_hour - peak % HOURS_PER_DAY).cast("int").alias("peak_hour"),
        F.max("rides").alias("peak_rides"),
    )
    n_days = demand.hours // HOURS_PER_DAY + 2
    return daily.join(broadcast_if_small(totals, n_days), "pickup_date").select(
        *daily.columns, (col("rides") / col("day_rides")).alias("share")
    )


def compute_weekly_profile(demand: HourlyDemand) -> DataFrame:
    """Each location's total, mean and greatest count per weekday and hour, zeros included."""
    observed = demand.counts.groupBy(
        LOCATION_COL, hour_of_week(to_epoch_hour(HOUR_COL)).alias("slot")
    ).agg(F.sum("rides").alias("rides"), F.max("rides").alias("max_rides"))
    # Every hour of the week that occurs at all occurs in the span's first week.
    first_week = sequence(lit(demand.first), lit(demand.first + HOURS_PER_WEEK - 1))
    n_hours = floor((demand.last - col("number")) / HOURS_PER_WEEK) + 1
    slots = (
        spread(demand.locations, LOCATION_COL)
        .select(LOCATION_COL, explode(first_week).alias("number"))
        .filter(col("number") <= demand.last)
        .select(
            LOCATION_COL, hour_of_week("number").alias("slot"), n_hours.alias("n_hours")
        )
    )
    return (
        slots.join(observed, [LOCATION_COL, "slot"], "left")
        .fillna(0, ["rides", "max_rides"])
        .select(
            LOCATION_COL,
            floor(col("slot") / HOURS_PER_DAY).cast("int").alias("day_of_week"),
            (col("slot") % HOURS_PER_DAY).alias("hour_of_day"),
            "n_hours",
            "rides",
            (col("rides") / col("n_hours")).alias("mean_rides"),
            "max_rides",
        )
    )


def find_idle_periods(
    demand: HourlyDemand, min_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Unbroken runs of at least ``min_hours`` hours without a ride: closures, or lost data.

    So long a run cannot lie between two rides of one bucket of ``min_hours`` hours. Only each
    bucket's first and last active hour are compared, which leaves one row per location and day.
    """
    number = to_epoch_hour(HOUR_COL)
    active = demand.counts.groupBy(LOCATION_COL, floor(number / min_hours)).agg(
        F.min(number).alias("wakes"), F.max(number).alias("sleeps")
    )
    in_order = Window.partitionBy(LOCATION_COL).orderBy("wakes")
    neighbours = {
        "slept": lag("sleeps", default=demand.first - 1).over(in_order),
        "is_final": lead("wakes").over(in_order).isNull(),
    }

    def run(first: Column, last: Column) -> Column:
        return struct(first.alias("first"), last.alias("last"))

    before = run(col("slept") + 1, col("wakes") - 1)
    after = when(col("is_final"), run(col("sleeps") + 1, lit(demand.last)))
    first, last = col("first"), col("last")
    return (
        active.withColumns(neighbours)
        .select(LOCATION_COL, inline(array(before, after)))
        .select(
            LOCATION_COL,
            from_epoch_hour(first).alias("first_hour"),
            from_epoch_hour(last).alias("last_hour"),
            (last - first + 1).cast("long").alias("idle_hours"),
            ((first == demand.first) | (last == demand.last)).alias("at_edge"),
        )
        .filter(col("idle_hours") >= min_hours)
    )


def detect_spikes(
    demand: HourlyDemand, factor: int = 3, min_rides: int = 3
) -> DataFrame:
    """Hours with over ``factor`` times the mean of the same hour in the four weeks before.

    The span's first four weeks have no such history and are not judged.
    """
    history = SEASONAL_WEEKS * HOURS_PER_WEEK
    earlier_weeks = (
        Window.partitionBy(LOCATION_COL, hour_of_week("number"))
        .orderBy("number")
        .rangeBetween(-history, -HOURS_PER_WEEK)
    )
    usual = coalesce(F.sum("rides").over(earlier_weeks), lit(0)) / SEASONAL_WEEKS
    rides = col("rides")
    return (
        demand.counts.withColumn("number", to_epoch_hour(HOUR_COL))
        .withColumn("usual_rides", usual)
        .filter(col("number") >= demand.first + history)
        .filter((rides >= min_rides) & (rides > factor * col("usual_rides")))
        .select(LOCATION_COL, HOUR_COL, "rides", "usual_rides")
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Pickups and drop-offs per location and hour, their ``net``, and its sum since midnight.

    A valid trip whose end station is not numeric is only a pickup.
    """

    def event(location: Column, hour: Column, is_pickup: bool) -> Column:
        return struct(
            location.alias("location_id"),
            hour.alias("clock_hour"),
            lit(is_pickup).alias("is_pickup"),
        )

    pickup = event(col(LOCATION_COL), col(HOUR_COL), True)
    drop_off = event(col("end_location"), floor_hour("end_time"), False)
    day = Window.partitionBy("location_id", col("clock_hour").cast("date")).orderBy(
        "clock_hour"
    )
    return (
        filter_valid_trips(trips)
        .withColumn("end_location", station_location(col("end_station_id")))
        .select(inline(array(pickup, drop_off)))
        .filter(col("location_id").isNotNull())
        .groupBy("location_id", "clock_hour")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net", col("dropoffs") - col("pickups"))
        .withColumn("day_net", F.sum("net").over(day))
    )


def compute_autocorrelation(
    demand: HourlyDemand, max_lag: int = HOURS_PER_WEEK
) -> DataFrame:
    """How strongly each location's series resembles itself 1 to ``max_lag`` hours earlier.

    It is null for a constant series. Each block of hours is reduced to one sum of products per lag
    inside its task; pairs of hours never become rows.
    """

    @arrow_udf("array<double>")
    def lagged_products(
        series: pa.Array, means: pa.Array, before_span: pa.Array
    ) -> pa.Array:
        sums = []
        for counts, mean, n_before in zip(
            series, means.to_numpy(), before_span.to_numpy()
        ):
            deviations = counts.values.to_numpy() - mean
            deviations[:n_before] = 0
            sums.append(np.correlate(deviations, deviations[max_lag:])[::-1])
        return pa.array(sums, pa.list_(pa.float64()))

    blocks = Blocks(demand.first, demand.last, history=max_lag, length=16 * max_lag)
    before_span = greatest(demand.first + max_lag - col("block_start"), lit(0))
    products = lagged_products("series", col("rides") / demand.hours, before_span)
    every_block = blocks.starts(lit(demand.first), lit(demand.last))
    return (
        build_dense_blocks(
            demand,
            blocks,
            only=sum_rides_by_location(demand.counts).select("*", every_block),
        )
        .select(LOCATION_COL, products.alias("products"))
        .select(
            LOCATION_COL,
            col("products")[0].alias("squares"),
            posexplode_non_empty("products", "lag_hours", "product"),
        )
        .filter(col("lag_hours").between(1, demand.hours - 1))
        .groupBy(LOCATION_COL, "lag_hours")
        .agg(try_divide(F.sum("product"), F.sum("squares")).alias("autocorrelation"))
    )
