"""Independent DuckDB reference queries that the tests compare with the post jobs' output."""

from __future__ import annotations

_POST_PROJECTION = """id, text, author.name AS fullname, author.lang AS country, retweet_count AS retweets,
    coalesce(list_aggregate([tag.text FOR tag IN hashtags], 'string_agg', ','), '') AS hashtag"""

_TAG_OCCURRENCES = """(
    SELECT *, lower(entry.text) AS tag FROM (SELECT *, unnest(hashtags) AS entry FROM posts) WHERE entry.text != '')"""

FLAT_POSTS = f"SELECT {_POST_PROJECTION} FROM posts"

FLAT_DELIVERIES = f"SELECT delivery_id, {_POST_PROJECTION} FROM posts"

DELIVERIES_BY_LOAD = f"""
SELECT delivery_id, {_POST_PROJECTION}, CASE WHEN received_at < '2017-03-08' THEN 'batch' ELSE 'stream' END AS loaded_by
FROM posts
"""

LATEST_POSTS = f"""
SELECT {_POST_PROJECTION} FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, delivery_id DESC) = 1
"""

FLAT_JSON_POSTS = """
WITH documents AS MATERIALIZED (SELECT msg_id, payload::JSON AS post FROM post_feed WHERE json_valid(payload))
SELECT * FROM (
    SELECT msg_id,
        CASE WHEN json_type(post, '$.id') LIKE '%BIGINT' THEN try_cast(post ->> '$.id' AS BIGINT) END AS id,
        CASE WHEN json_type(post, '$.text') = 'VARCHAR' THEN post ->> '$.text' END AS text,
        CASE WHEN json_type(post, '$.user.name') = 'VARCHAR' THEN post ->> '$.user.name' END AS fullname,
        CASE WHEN json_type(post, '$.user.lang') = 'VARCHAR' THEN post ->> '$.user.lang' END AS country,
        CASE WHEN json_type(post, '$.retweet_count') LIKE '%BIGINT'
            THEN try_cast(post ->> '$.retweet_count' AS INT) END AS retweets,
        coalesce(list_aggregate(
            [json_extract_string(tag, '$') FOR tag IN json_extract(post, '$.hashtags[*].text')
                IF json_type(tag) = 'VARCHAR'], 'string_agg', ','), '') AS hashtag
    FROM documents)
WHERE id IS NOT NULL
"""

HASHTAG_ROWS = """
SELECT delivery_id, tag_no::INT AS tag_no, id, entry.text AS tag
FROM (SELECT *, unnest(hashtags) AS entry, generate_subscripts(hashtags, 1) AS tag_no FROM posts)
WHERE entry.text IS NOT NULL
"""

HASHTAG_WINDOWS = f"""
SELECT window_start, tag, count(DISTINCT id) AS post_count
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTES, created_at) - to_minutes(unnest([0, 30])) AS window_start
      FROM {_TAG_OCCURRENCES} WHERE received_at <= created_at + INTERVAL 2 HOURS)
GROUP BY 1, 2
"""

COUNTRY_TOTALS = """
SELECT author.lang AS country, count(*) AS deliveries,
    count(*) FILTER (list_count([tag.text FOR tag IN hashtags]) > 0) AS tagged_deliveries,
    sum(retweet_count)::BIGINT AS retweet_sum, max(retweet_count) AS retweet_max
FROM posts GROUP BY 1
"""

TOP_TAGS = f"""
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY post_count DESC, tag))::INT AS place, tag, post_count
FROM (SELECT author.lang AS lang, tag, count(DISTINCT id) AS post_count FROM {_TAG_OCCURRENCES} GROUP BY 1, 2)
WHERE lang IS NOT NULL QUALIFY place <= 10
"""

REPLY_THREADS = """
WITH RECURSIVE links AS (
    SELECT id, min(reply_to_id) FILTER (reply_to_id < id AND reply_to_id IN (SELECT id FROM posts)) AS parent
    FROM posts GROUP BY id),
threads(id, thread_id, depth) AS (
    SELECT id, id, 0 FROM links WHERE parent IS NULL
    UNION ALL SELECT links.id, thread_id, depth + 1 FROM threads JOIN links ON links.parent = threads.id)
SELECT * FROM threads
"""

MENTIONS = """
SELECT delivery_id, generate_subscripts(handles, 1)::INT AS mention_no, lower(unnest(handles)) AS handle
FROM (SELECT delivery_id, regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1) AS handles FROM posts)
"""
