"""Post datasets and the converters that flatten them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lower, transform, when

from tablewright.functions.json import (
    DOCUMENT_ROOT_PATH,
    json_array,
    json_integer,
    json_string,
    parse_document,
)
from tablewright.functions.text import join_texts
from tablewright.functions.times import to_epoch_seconds
from tablewright.plans.lineage import with_column_no_inline
from tablewright.sources.dataset import Dataset
from tablewright.streaming.converters import REJECT_REASON, register_converter
from tablewright.streaming.replay import StreamReplay

POSTS = Dataset(
    "posts",
    """
    delivery_id bigint, received_at timestamp_ntz, id bigint, created_at timestamp_ntz, text string,
    author struct<handle: string, name: string, lang: string>, retweet_count int,
    hashtags array<struct<text: string, pos: int>>, reply_to_id bigint
    """,
)
POST_FEED = Dataset(
    "post_feed", "msg_id bigint, received_at timestamp_ntz, payload string"
)

# Schema of a flattened post. Despite its name, country holds the author's language.
POST_COLUMNS = "id bigint, text string, fullname string, country string, retweets int, hashtag string"


def flatten_posts(messages: DataFrame) -> DataFrame:
    """Derive the remaining ``POST_COLUMNS`` from nested messages. Registered as the ``post`` converter."""
    return messages.withColumns(
        {
            "fullname": col("author.name"),
            "country": col("author.lang"),
            "retweets": col("retweet_count"),
            "hashtag": join_texts(col("hashtags.text")),
        }
    )


def flatten_json_posts(messages: DataFrame) -> DataFrame:
    """Extract ``POST_COLUMNS`` from the JSON object in ``payload``. Registered as the ``json_post`` converter.

    Fields with the wrong JSON type become null. Messages without an integer id are rejected.
    """
    post = col("_post")
    tags = transform(
        json_array(post, f"{DOCUMENT_ROOT_PATH}.hashtags"),
        lambda tag: json_string(tag, "$.text"),
    )
    flattened = with_column_no_inline(
        messages, "_post", parse_document(col("payload"))
    ).withColumns(
        {
            "id": json_integer(post, f"{DOCUMENT_ROOT_PATH}.id"),
            "text": json_string(post, f"{DOCUMENT_ROOT_PATH}.text"),
            "fullname": json_string(post, f"{DOCUMENT_ROOT_PATH}.user.name"),
            "country": json_string(post, f"{DOCUMENT_ROOT_PATH}.user.lang"),
            "retweets": json_integer(
                post, f"{DOCUMENT_ROOT_PATH}.retweet_count", "int"
            ),
            "hashtag": join_texts(tags),
        }
    )
    reject_reason = when(post.isNull(), "not_json").when(col("id").isNull(), "no_id")
    return flattened.withColumn(REJECT_REASON, reject_reason).drop("_post")


register_converter("post", flatten_posts)
# JSON allows duplicate keys. Spark treats them as malformed unless configured to keep the last value.
register_converter(
    "json_post", flatten_json_posts, {"spark.sql.variant.allowDuplicateKeys": "true"}
)


def explode_hashtags(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per non-empty hashtag, with the given ``columns`` and the lowercased ``tag``."""
    # Filtering after the explode would prevent nested schema pruning on the selected columns.
    tags = F.filter("hashtags.text", lambda text: text != "")
    return posts.select(*columns, explode(tags).alias("tag")).withColumn(
        "tag", lower("tag")
    )


def replay_posts(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None, parts: int = 2
) -> StreamReplay:
    """Create a stream replay of the posts in arrival order, optionally selecting a subset of ``columns``."""
    posts = POSTS.read(spark, data_dir)
    return StreamReplay(
        posts.select("received_at", *columns) if columns else posts,
        to_epoch_seconds(col("received_at")),
        parts,
    )
