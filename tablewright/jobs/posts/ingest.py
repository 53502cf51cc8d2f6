"""Stream post messages through converters into persistent tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tablewright.jobs.posts.inputs import POST_COLUMNS, POST_FEED, POSTS, replay_posts
from tablewright.session import create_isolated_session
from tablewright.streaming.converters import convert, register_converter
from tablewright.streaming.streams import Streams
from tablewright.tables.maintenance import compact
from tablewright.tables.table import LoadId
from tablewright.tables.warehouse import Warehouse

DELIVERY_COLUMNS = f"delivery_id bigint, {POST_COLUMNS}"


def post_stream_table(
    spark: SparkSession, data_dir: str, files_per_batch: int = 0
) -> DataFrame:
    """Run the full lifecycle of a stream table of flattened posts and return the persisted rows.

    The init, start and stop calls are repeated to simulate a script rerun, which does not affect the result.
    Each micro-batch reads all pending files, or at most ``files_per_batch`` if set.
    """
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    posts = POSTS.read_stream(spark, data_dir, **options)
    streams = Streams(Warehouse.for_job(spark, "post_stream"))
    streams.stop()
    streams.init(interval_seconds=2)
    streams.init(interval_seconds=4)
    history_table = streams.create_table("live_posts", POST_COLUMNS, posts, "post")
    try:
        streams.start()
        streams.start()
        streams.catch_up()
    finally:
        streams.stop()
        streams.stop()
    streams.drop_table("live_posts")
    return history_table.read()


def post_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery exactly once while recreating and restarting the stream for each replay batch."""
    warehouse = Warehouse.for_job(spark, "post_restart")
    replay = replay_posts(spark, data_dir)

    def restart_stream() -> None:
        streams = Streams(warehouse)
        streams.create_table(
            "live_posts", DELIVERY_COLUMNS, replay.stream(), "post", into="posts"
        )
        streams.catch_up()
        streams.drop_table("live_posts")

    replay.play(restart_stream)
    restart_stream()
    return warehouse.read("posts")


def stream_current_batch_query(
    spark: SparkSession, data_dir: str, interval_seconds: float = 2, parts: int = 3
) -> DataFrame:
    """Query a running stream table by name after each micro-batch and union the results, tagged by ``batch_no``.

    Arrival time is split into ``parts`` equal ranges, and each non-empty range becomes one micro-batch.
    """
    spark = create_isolated_session(spark)
    replay = replay_posts(spark, data_dir, parts=parts)
    streams = Streams(Warehouse.for_job(spark, "current_batch"))
    streams.init(interval_seconds)
    history_table = streams.create_table(
        "live_posts", DELIVERY_COLUMNS, replay.stream(), "post"
    )

    def query_current_batch(batch_no: int) -> DataFrame:
        return history_table.warehouse.sql(
            "SELECT ? AS batch_no, * FROM live_posts", [batch_no]
        )

    batch_results = [query_current_batch(0)]
    try:
        for batch_no in replay.deliveries():
            streams.start()
            streams.await_batches("live_posts", batch_no)
            batch_results.append(query_current_batch(batch_no))
    finally:
        streams.stop()
    streams.drop_table("live_posts")
    return reduce(DataFrame.union, batch_results)


def post_backfill_and_stream(
    spark: SparkSession, data_dir: str, live_from: str = "2017-03-08 00:00:00"
) -> DataFrame:
    """Backfill a table with posts received before ``live_from``, stream in the rest, then compact and read it."""
    is_live = col("received_at") >= lit(live_from).cast("timestamp_ntz")
    stream_df = (
        POSTS.read_stream(spark, data_dir)
        .filter(is_live)
        .withColumn("loaded_by", lit("stream"))
    )
    backfill_df = (
        POSTS.read(spark, data_dir)
        .filter(~is_live)
        .withColumn("loaded_by", lit("batch"))
    )

    streams = Streams(Warehouse.for_job(spark, "post_backfill"))
    table = streams.create_table(
        "live_posts",
        f"{DELIVERY_COLUMNS}, loaded_by string",
        stream_df,
        "post",
        into="posts",
    )
    table.append(
        convert(backfill_df, "post").select(*table.definition.schema.names),
        load=LoadId("backfill"),
    )
    streams.catch_up()
    streams.drop_table("live_posts")
    compact(table)
    return table.read()


def stream_json_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw JSON messages into a posts table, quarantining invalid messages, and return its rows."""
    spark = create_isolated_session(spark)
    streams = Streams(Warehouse.for_job(spark, "json_posts"))
    messages = POST_FEED.read_stream(spark, data_dir)
    history_table = streams.create_table(
        "live_posts", f"msg_id bigint, {POST_COLUMNS}", messages, "json_post"
    )
    streams.catch_up()
    streams.drop_table("live_posts")
    return history_table.read()


def hashtag_rows(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per non-null hashtag, with its 1-based position in the hashtag array."""
    tags = messages.select(
        "delivery_id", "id", posexplode("hashtags.text").alias("index", "tag")
    )
    return tags.filter("tag IS NOT NULL").withColumn("tag_no", col("index") + 1)


def stream_hashtag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts through the ``hashtag_rows`` converter into a hashtag table and return its rows."""
    register_converter("hashtags", hashtag_rows)
    streams = Streams(Warehouse.for_job(spark, "hashtag_rows"))
    schema = "delivery_id bigint, tag_no int, id bigint, tag string"
    history_table = streams.create_table(
        "live_tags", schema, POSTS.read_stream(spark, data_dir), "hashtags"
    )
    streams.catch_up()
    streams.drop_table("live_tags")
    return history_table.read()
