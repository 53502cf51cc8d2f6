"""Batch reports on hashtags, mentions and reply threads."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc

from tablewright.jobs.posts.inputs import POSTS, explode_hashtags
from tablewright.operators.hierarchy import find_roots
from tablewright.operators.joins import semi_join
from tablewright.operators.mapping import Record, map_partitions
from tablewright.operators.ranking import top_n_per_group


def hashtag_top_by_language(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` hashtags per language, ranked by distinct post count."""
    tag_occurrences = explode_hashtags(
        POSTS.read(spark, data_dir), "author.lang", "id"
    ).filter("lang IS NOT NULL")
    tag_counts = tag_occurrences.groupBy("lang", "tag").agg(
        count_distinct("id").alias("post_count")
    )
    top_tags = top_n_per_group(tag_counts, ["lang"], [desc("post_count"), "tag"], count)
    return top_tags.select("lang", "place", "tag", "post_count")


def post_reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread root and reply depth of each post.

    A reply is linked only if its parent exists and has a lower id. Any other post is a thread root.
    """
    posts = POSTS.read(spark, data_dir)
    replies = posts.filter("reply_to_id < id").selectExpr(
        "id AS node", "reply_to_id AS parent"
    )
    valid_replies = semi_join(replies, posts.selectExpr("id AS parent"), ["parent"])
    all_nodes = posts.selectExpr("id AS node", "NULL AS parent")
    parent_links = (
        valid_replies.union(all_nodes)
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    return find_roots(parent_links).selectExpr(
        "node AS id", "top AS thread_id", "int(depth) AS depth"
    )


def partition_function_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions from each delivery with ``find_mentions``, compiling the regex once per partition."""
    return map_partitions(
        POSTS.read(spark, data_dir).select("delivery_id", "text"),
        find_mentions,
        "delivery_id bigint, mention_no int, handle string",
        set_up=lambda: re.compile(r"@(\w+)", re.ASCII),
    )


def find_mentions(
    posts: Iterator[Record], mention: re.Pattern
) -> Iterator[tuple[int, int, str]]:
    for post in posts:
        for mention_no, handle in enumerate(
            mention.findall(post["text"] or ""), start=1
        ):
            yield post["delivery_id"], mention_no, handle.lower()
