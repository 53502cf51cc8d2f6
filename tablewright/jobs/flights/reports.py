"""On-time performance reports over the flight archive. Duplicate rows are counted and codes are matched exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    grouping,
    lag,
    lit,
    rtrim,
    when,
)

from tablewright.functions.numbers import sum_or_zero
from tablewright.jobs.flights.inputs import (
    CARRIERS,
    DATE_COLUMNS,
    FLIGHTS,
    has_known_aircraft,
    is_late,
    with_carrier_name,
    with_delay_bin,
)
from tablewright.operators.checks import compute_match_ratio
from tablewright.operators.joins import filter_groups_with_match, split_skewed_keys
from tablewright.operators.paths import shortest_path_lengths
from tablewright.operators.ranking import top_n_per_group, top_rows
from tablewright.plans.sizing import get_shuffle_partitions

# Maps each output column to the source column holding the delay minutes for that cause.
DELAY_CAUSES = {
    "carrier_minutes": "carrierdelay",
    "weather_minutes": "weatherdelay",
    "nas_minutes": "nasdelay",
    "security_minutes": "securitydelay",
    "aircraft_minutes": "lateaircraftdelay",
}


def late_arrival_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of late arrivals and their share of all flights."""
    late_ratio = compute_match_ratio(FLIGHTS.read(spark, data_dir), is_late("arrdelay"))
    return late_ratio.toDF("flight_rows", "late_rows", "late_share")


def worst_delays_top(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the top ``count`` flights by arrival delay."""
    flight_cols = [*DATE_COLUMNS, "uniquecarrier", "flightnum", "origin", "dest"]
    delays = (
        FLIGHTS.read(spark, data_dir)
        .filter("arrdelay IS NOT NULL")
        .select("arrdelay", *flight_cols)
    )
    return top_rows(delays, [desc("arrdelay"), *flight_cols], count)


def diverted_aircraft_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all legs for each aircraft and date with at least one diverted leg."""
    detail_cols = [
        "crsdeptime",
        "uniquecarrier",
        "flightnum",
        "origin",
        "dest",
        "arrdelay",
        "diverted",
    ]
    legs = (
        FLIGHTS.read(spark, data_dir)
        .filter(has_known_aircraft())
        .select("tailnum", *DATE_COLUMNS, *detail_cols)
    )
    return filter_groups_with_match(
        legs, ["tailnum", *DATE_COLUMNS], col("diverted") == 1
    )


def delay_slot_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each carrier's flights per arrival delay bin."""
    flights = with_delay_bin(FLIGHTS.read(spark, data_dir))
    bin_counts = flights.groupBy("uniquecarrier", "arrdelayslot").agg(
        F.count("*").alias("flight_rows")
    )
    carrier_total = F.sum("flight_rows").over(Window.partitionBy("uniquecarrier"))
    return bin_counts.withColumn("carrier_share", col("flight_rows") / carrier_total)


def carrier_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly on-time performance per carrier. Names are joined after aggregation to keep the join small."""
    monthly_stats = (
        FLIGHTS.read(spark, data_dir)
        .groupBy(rtrim("uniquecarrier").alias("uniquecarrier"), "yeari", "monthi")
        .agg(
            F.count("*").alias("flight_rows"),
            count_if(col("cancelled") == 1).alias("cancelled_rows"),
            count_if(is_late("arrdelay")).alias("late_rows"),
            (F.sum("arrdelay") / F.count("arrdelay")).alias("mean_arrdelay"),
        )
    )
    enriched = with_carrier_name(monthly_stats, CARRIERS.read(spark, data_dir))
    return enriched.select(
        *monthly_stats.columns[:3], "carrier_name", *monthly_stats.columns[3:]
    )


def route_delay_ranking(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top ``count`` routes per origin by total arrival delay, treating early arrivals as zero delay."""
    routes = (
        FLIGHTS.read(spark, data_dir)
        .filter("origin IS NOT NULL AND dest IS NOT NULL AND arrdelay IS NOT NULL")
        .groupBy("origin", "dest")
        .agg(
            F.count("*").alias("flight_rows"),
            F.sum(greatest("arrdelay", lit(0))).alias("delay_minutes"),
        )
    )
    top_routes = top_n_per_group(
        routes, ["origin"], [desc("delay_minutes"), "dest"], count
    )
    return top_routes.select("origin", "place", "dest", "flight_rows", "delay_minutes")


def delay_cause_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delay minutes by cause per carrier and month, with carrier subtotals and a grand total.

    The subtotals are rolled up from the monthly totals, so each flight is aggregated only once.
    """
    group_cols = ["uniquecarrier", "yeari", "monthi"]
    monthly_totals = (
        FLIGHTS.read(spark, data_dir)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("flight_rows"),
            *(F.sum(cause).alias(name) for name, cause in DELAY_CAUSES.items()),
        )
    )
    # Spark emits no grand total for empty input, so add a zero-count placeholder row and filter it out afterwards.
    padded = monthly_totals.unionByName(
        spark.sql("SELECT 0L AS flight_rows"), allowMissingColumns=True
    )
    rollup_level = when(grouping("uniquecarrier") == 1, "all").when(
        grouping("yeari") == 1, "carrier"
    )
    return (
        padded.groupingSets([group_cols, ["uniquecarrier"], []], *group_cols)
        .agg(
            rollup_level.otherwise("month").alias("row_level"),
            *(sum_or_zero(name).alias(name) for name in ("flight_rows", *DELAY_CAUSES)),
        )
        .filter("flight_rows > 0 OR row_level = 'all'")
        .select("row_level", *monthly_totals.columns)
    )


def aircraft_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per aircraft how often a late arrival is followed by a late departure on the day's next leg.

    Duplicate legs are rare, so the window logic skips them, avoiding a deduplication shuffle. Only skewed keys
    (tail numbers with far more records in a year than an aircraft can fly) are deduplicated first, which limits
    their window partitions to one row per departure time.
    """
    leg_key = ["tailnum", *DATE_COLUMNS, "crsdeptime"]
    legs = (
        FLIGHTS.read(spark, data_dir)
        .filter(has_known_aircraft() & col("crsdeptime").isNotNull())
        .select(
            *leg_key,
            is_late("arrdelay").alias("arrives_late"),
            is_late("depdelay").alias("leaves_late"),
        )
        .fillna(False)
    )
    non_skewed, skewed = split_skewed_keys(legs, ["tailnum", "yeari"])
    deduplicated = skewed.groupBy(*leg_key).agg(
        *(F.max(flag).alias(flag) for flag in ("arrives_late", "leaves_late"))
    )
    # A turnaround is counted on the first record of its outbound leg, so late departures must sort first.
    day_window = Window.partitionBy("tailnum", *DATE_COLUMNS).orderBy(
        "crsdeptime", desc("leaves_late")
    )
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_leg = lag("crsdeptime").over(day_window)
    last_late_leg = F.max(when(col("arrives_late"), col("crsdeptime"))).over(
        preceding_window
    )
    turnarounds = (
        non_skewed.unionByName(deduplicated)
        # These rows compress so well that AQE's size-based coalescing would leave too many to sort per partition.
        .repartition(get_shuffle_partitions(spark), "tailnum", *DATE_COLUMNS)
        .withColumns({"previous_leg": previous_leg, "last_late_leg": last_late_leg})
        .filter("previous_leg < crsdeptime")
    )
    arrived_late = col("previous_leg") == col("last_late_leg")
    return turnarounds.groupBy("tailnum").agg(
        F.count("*").alias("turns"),
        count_if(arrived_late).alias("late_arrivals"),
        count_if(arrived_late & col("leaves_late")).alias("carried_over"),
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentile of arrival delay per origin airport.

    Delays are whole minutes, so a histogram is exact, as well as smaller and faster than a quantile sketch.
    """
    delays = FLIGHTS.read(spark, data_dir).filter(
        "origin IS NOT NULL AND arrdelay IS NOT NULL"
    )
    origin_window = Window.partitionBy("origin")
    histogram = (
        delays.groupBy("origin", "arrdelay")
        .count()
        .withColumn(
            "rows_up_to", F.sum("count").over(origin_window.orderBy("arrdelay"))
        )
        .withColumn("delay_rows", F.sum("count").over(origin_window))
    )
    percentiles = [
        F.min(
            when(
                100 * col("rows_up_to") >= percent * col("delay_rows"), col("arrdelay")
            )
        ).alias(name)
        for name, percent in {"p50": 50, "p90": 90, "p99": 99}.items()
    ]
    return histogram.groupBy("origin", "delay_rows").agg(*percentiles)


def airport_min_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path, in non-cancelled legs, from each airport to every other reachable airport."""
    routes = (
        FLIGHTS.read(spark, data_dir).filter("cancelled = 0").select("origin", "dest")
    )
    return shortest_path_lengths(routes).toDF("origin", "dest", "min_legs")
