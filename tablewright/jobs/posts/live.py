"""Streaming queries that incrementally update tables derived from the post stream.

Each job replays the posts in batches, stopping after each batch and resuming from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, expr, window

from tablewright.jobs.posts.inputs import POST_COLUMNS, replay_posts, explode_hashtags
from tablewright.schema import as_struct
from tablewright.streaming.converters import convert
from tablewright.streaming.distinct import DistinctCountSink
from tablewright.streaming.frequent import FrequentItemsSink
from tablewright.streaming.streams import Streams
from tablewright.tables.warehouse import Warehouse

MAX_LATENESS = "2 hours"


def stream_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery of each post into a table and return its rows.

    State is stored in the table itself, so late deliveries are always processed.
    """
    replay = replay_posts(spark, data_dir)
    post_columns = as_struct(POST_COLUMNS).names
    version_columns = ["received_at", "delivery_id"]
    deliveries = convert(replay.stream(), "post").select(
        *post_columns, *version_columns
    )
    streams = Streams(Warehouse.for_job(spark, "latest_posts"))
    table = streams.maintain_table("latest_posts", deliveries, ["id"], version_columns)
    replay.play(streams.catch_up)
    return table.read().select(*post_columns)


def define_hashtag_window_counts(
    streams: Streams, name: str, posts: DataFrame
) -> DistinctCountSink:
    """Define running counts of distinct posts per tag over one-hour windows that slide every 30 minutes.

    A delivery is counted if it was received within ``MAX_LATENESS`` of creation, regardless of processing time.
    """
    on_time_posts = posts.filter(
        col("received_at") <= col("created_at") + expr(f"INTERVAL {MAX_LATENESS}")
    )
    windowed = explode_hashtags(on_time_posts, "id", "created_at").select(
        window("created_at", "60 minutes", "30 minutes"), "*"
    )
    tag_occurrences = windowed.selectExpr(
        "window.start AS window_start", "tag", "id", "to_date(window.start) AS day"
    )
    sink = DistinctCountSink(streams.warehouse, name, tag_occurrences.schema)
    streams.follow(name, tag_occurrences, sink)
    return sink


def stream_hashtag_windows(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Run the query from ``define_hashtag_window_counts`` and return its counts, including open windows."""
    replay = replay_posts(spark, data_dir, ["id", "created_at", "hashtags"], parts)
    streams = Streams(Warehouse.for_job(spark, "hashtag_windows"))
    sink = define_hashtag_window_counts(streams, "tag_windows", replay.stream())
    replay.play(streams.catch_up)
    return sink.counts.read().withColumnRenamed("members", "post_count")


def stream_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of running delivery and retweet totals per ``country`` and return its rows."""
    replay = replay_posts(spark, data_dir, ["author", "retweet_count", "hashtags"])
    totals = (
        convert(replay.stream(), "post")
        .groupBy("country")
        .agg(
            count("*").alias("deliveries"),
            count(array_max("hashtags.text")).alias("tagged_deliveries"),
            F.sum("retweets").alias("retweet_sum"),
            F.max("retweets").alias("retweet_max"),
        )
    )
    streams = Streams(Warehouse.for_job(spark, "country_totals"))
    table = streams.maintain_table(
        "country_totals", totals, ["country"], ["deliveries"]
    )
    replay.play(streams.catch_up)
    return table.read()


def stream_frequent_hashtags(
    spark: SparkSession, data_dir: str, min_support: float = 0.005
) -> DataFrame:
    """Return tags whose relative frequency reaches ``min_support``, estimated to within ``min_support / 10``."""
    replay = replay_posts(spark, data_dir, ["hashtags"])
    warehouse = Warehouse.for_job(spark, "frequent_tags")
    sink = FrequentItemsSink(warehouse, "tag_summary", counters=int(10 / min_support))
    streams = Streams(warehouse)
    streams.follow("tags", explode_hashtags(replay.stream()), sink)
    replay.play(streams.catch_up)
    return sink.above(min_support).toDF("tag", "use_estimate", "total_uses")
