"""Tests for stream tables, their lifecycle, and sink idempotency under replay. The messages are synthetic."""

from __future__ import annotations

import json
import random
import time
import uuid
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tablewright import LoadId, Streams, Warehouse, register_converter
from tablewright.jobs.posts.ingest import post_stream_table
from tablewright.jobs.posts.inputs import POSTS
from tablewright.jobs.posts.live import define_hashtag_window_counts
from tablewright.session import create_isolated_session
from tablewright.sources.records import from_rows
from tablewright.streaming.converters import make_message_converter
from tablewright.streaming.frequent import FrequentItemsSink
from tablewright.streaming.related import MatchingGroupsSink
from tablewright.streaming.replay import StreamReplay
from tablewright.tables.maintenance import compact
from tests.support import collect_multiset, local_path, collect_tuples, write_dataset


class Inbox:
    """A file stream source backed by a directory that tests write JSON messages to."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder

    def stream(self, columns="id int, words string"):
        return self._spark.readStream.schema(columns).json(str(self._folder))

    def deliver(self, *messages):
        temp_file = self._folder / "_draft"
        temp_file.write_text(
            "\n".join(
                json.dumps(message, default=datetime.isoformat) for message in messages
            )
        )
        temp_file.rename(self._folder / f"{uuid.uuid4()}.json")


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


@pytest.fixture
def streams(warehouse):
    streams = Streams(warehouse, state_partitions=2)
    yield streams
    streams.stop()


def delete_last_commit(streams):
    """Delete the latest checkpoint commit to simulate a crash between a batch's last write and its commit."""
    [commits_dir] = local_path(streams.warehouse.root).glob("_streams/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").partition(".")[0] == str(last_batch_id):
            file.unlink()


def test_lifecycle_commands_are_idempotent(spark, streams, inbox):
    streams.stop()
    streams.init(2)
    streams.init(4)
    streams.create_table("Messages", "id bigint", inbox.stream())
    streams.start()
    streams.start()
    assert (len(spark.streams.active), streams.running, streams.interval_seconds) == (
        1,
        ["messages"],
        4,
    )
    with pytest.raises(RuntimeError, match="stop"):
        streams.drop_table("messages")
    streams.stop()
    streams.stop()
    streams.drop_table("MESSAGES")
    streams.drop_table("messages", if_exists=True)
    assert not spark.streams.active and not spark.catalog.tableExists("messages")


def test_rejects_unknown_and_duplicate_names(streams, inbox):
    with pytest.raises(LookupError, match="converter"):
        streams.create_table("messages", "id int", inbox.stream(), "unheard_of")
    with pytest.raises(LookupError):
        streams.drop_table("messages")
    streams.create_table("messages", "id int", inbox.stream())
    with pytest.raises(ValueError, match="already"):
        streams.create_table("messages", "id int", inbox.stream())


def test_view_shows_current_batch_and_history_keeps_all_batches(spark, streams, inbox):
    history = streams.create_table("messages", "id int", inbox.stream())
    streams.start()
    assert spark.table("messages").isEmpty()
    for message_id in (1, 2):
        inbox.deliver({"id": message_id})
        streams.catch_up()
        assert collect_tuples(spark.sql("SELECT * FROM messages")) == [(message_id,)]
    assert sorted(collect_tuples(history.read())) == [(1,), (2,)]


def test_python_converter_emits_zero_or_more_rows_per_message(streams, inbox):
    def split_words(message):
        return [
            {"id": message["id"], "word": word} for word in message["words"].split()
        ]

    register_converter(
        "Words", make_message_converter(split_words, "id int, word string")
    )
    history = streams.create_table(
        "words", "word varchar(5), id bigint", inbox.stream(), "words"
    )
    inbox.deliver({"id": 1, "words": "a b a"}, {"id": 2, "words": ""})
    streams.catch_up()
    assert collect_multiset(history.read()) == {("a", 1): 2, ("b", 1): 1}


def test_rejected_messages_are_stored_with_reject_reason(streams, inbox):
    history = streams.create_table(
        "posts", "id bigint", inbox.stream("payload string"), "json_post"
    )
    inbox.deliver({"payload": '{"id":1}'}, {"payload": '{"id":'}, {"payload": "{}"})
    streams.catch_up()
    assert collect_tuples(history.read()) == [(1,)]
    rejects_df = streams.warehouse.read("posts_rejects").select(
        "payload", "reject_reason"
    )
    assert sorted(collect_tuples(rejects_df)) == [
        ('{"id":', "not_json"),
        ("{}", "no_id"),
    ]


def test_converter_applies_required_settings_to_any_session(spark, tmp_path):
    session = create_isolated_session(spark)
    session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    inbox = Inbox(session, tmp_path)
    streams = Streams(Warehouse.for_job(session, "test"))
    history = streams.create_table(
        "posts", "id bigint", inbox.stream("payload string"), "json_post"
    )
    inbox.deliver({"payload": '{"id":7,"extra":1,"extra":2}'})
    streams.catch_up()
    assert collect_tuples(history.read()) == [(7,)]


def test_next_batch_waits_for_trigger_interval(streams, inbox):
    history = streams.create_table("messages", "id int", inbox.stream())
    inbox.deliver({"id": 1})
    streams.init(interval_seconds=10**6)
    streams.start()
    streams.await_batches("messages", 1)
    inbox.deliver({"id": 2})
    time.sleep(3)
    assert collect_tuples(history.read()) == [(1,)]
    streams.catch_up()
    assert history.count() == 2 and streams.running == ["messages"]


def test_stream_table_job_ingests_all_batches_and_terminates_on_empty_input(
    spark, awkward_dir, tmp_path
):
    ingested_df = post_stream_table(spark, awkward_dir, files_per_batch=1)
    assert collect_multiset(ingested_df.select("id")) == collect_multiset(
        POSTS.read(spark, awkward_dir).select("id")
    )
    write_dataset(tmp_path, POSTS, [], files=0)
    assert post_stream_table(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("compacted", [False, True])
def test_batch_replayed_after_crash_is_stored_exactly_once(streams, inbox, compacted):
    history = streams.create_table(
        "messages", "id int", inbox.stream().dropDuplicates(["id"])
    )
    for message_id in (1, 2):
        inbox.deliver({"id": message_id})
        streams.catch_up()
    delete_last_commit(streams)
    if compacted:
        compact(history)
    inbox.deliver({"id": 2}, {"id": 3})
    streams.catch_up()
    assert sorted(collect_tuples(history.read())) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("state_on_disk", [False, True])
def test_running_totals_recover_after_crash(warehouse, inbox, state_on_disk):
    streams = Streams(warehouse, state_partitions=2, state_on_disk=state_on_disk)
    totals = streams.maintain_table(
        "totals", inbox.stream().groupBy("words").count(), ["words"], ["count"]
    )
    inbox.deliver({"words": "a"}, {"words": "a"}, {})
    streams.catch_up()
    assert collect_multiset(totals.read()) == Counter([("a", 2), (None, 1)])
    delete_last_commit(streams)
    inbox.deliver({}, {"words": "b"})
    streams.catch_up()
    assert collect_multiset(totals.read()) == Counter([("a", 2), ("b", 1), (None, 2)])


def test_sink_failure_propagates_and_batch_is_retried(streams, inbox):
    load_ids = []

    def flaky_sink(batch_df, load_id):
        load_ids.append(load_id)
        if len(load_ids) == 1:
            raise OSError("storage is away")

    streams.follow("messages", inbox.stream(), flaky_sink)
    inbox.deliver({"id": 1})
    with pytest.raises(StreamingQueryException, match="storage is away"):
        streams.catch_up()
    streams.catch_up()
    assert len(load_ids) == 2 and load_ids[0] == load_ids[1]


@pytest.mark.parametrize("step", [1, -1])
def test_window_counts_are_unaffected_by_arrival_order_event_age_and_replay(
    streams, inbox, step
):
    schema = "id bigint, created_at timestamp_ntz, received_at timestamp_ntz, hashtags array<struct<text: string>>"
    windows = define_hashtag_window_counts(streams, "windows", inbox.stream(schema))
    old_ts = datetime(1969, 12, 31, 23, 30)
    new_ts = datetime(2017, 3, 6)
    half_hour = timedelta(minutes=30)
    for post_id, created_at, hours_late in [
        (1, old_ts + half_hour / 2, 0),
        (2, new_ts, 2),
        (2, new_ts, 1),
        (3, new_ts, 0),
    ][::step]:
        post = {
            "id": post_id,
            "created_at": created_at,
            "hashtags": [{"text": "A"}, {"text": "a"}],
        }
        late_post = post | {"id": 9, "received_at": created_at + timedelta(hours=3)}
        inbox.deliver(
            post | {"received_at": created_at + timedelta(hours=hours_late)}, late_post
        )
        streams.catch_up()
    delete_last_commit(streams)
    streams.catch_up()
    expected = [
        (old_ts - half_hour, "a", 1),
        (old_ts, "a", 1),
        (new_ts - half_hour, "a", 2),
        (new_ts, "a", 2),
    ]
    assert (
        sorted(collect_tuples(windows.counts.read())) == expected
        and windows.members.count() == 6
    )


def test_replay_delivers_all_rows_in_arrival_order(spark, streams):
    df = from_rows(
        spark,
        [(None,), (-(2**63),), (0,), (2**63 - 1,), (2**63 - 1,)],
        "arrival bigint",
    )
    replay = StreamReplay(df, col("arrival"), parts=11)
    batches = []
    streams.follow(
        "rows",
        replay.stream(),
        lambda batch_df, _: batches.append(collect_multiset(batch_df)),
    )
    replay.play(streams.catch_up)
    assert batches == [{(None,): 1, (-(2**63),): 1}, {(0,): 1}, {(2**63 - 1,): 2}]


def test_frequent_items_summary_respects_size_and_error_bounds(spark, warehouse):
    sink = FrequentItemsSink(warehouse, "summary", counters=9)
    rng = random.Random(4)
    exact_counts = Counter()
    for batch_id in range(4):
        items = [
            f"item{int(rng.paretovariate(0.6)) + batch_id % 2}" for _ in range(500)
        ]
        exact_counts.update(items)
        for _ in range(2):
            sink(
                from_rows(spark, zip([*items, None]), "item string"),
                LoadId("feed", batch_id),
            )
        assert sink.summary.count() <= 10 < len(exact_counts)
    frequent_items = sink.above(0.12).collect()
    assert (
        {row.item for row in frequent_items}
        >= {item for item, count in exact_counts.items() if count >= 240}
        != set()
    )
    assert all(
        row.total == 2000 and 0 <= exact_counts[row.item] - row.estimate <= 200
        for row in frequent_items
    )


def test_matching_groups_sink_emits_rows_exactly_once_when_key_matches(
    spark, warehouse
):
    schema = "key string, source string"
    sink = MatchingGroupsSink(
        warehouse.create_table("related", schema), "key", col("source") == "x"
    )
    batches = [
        ([("a", "-"), ("a", "-"), ("b", "-"), (None, "x")], 0),
        ([("a", "x"), ("a", "x"), ("c", "-")], 4),
        ([("a", "x"), ("a", "-"), ("c", "x")], 8),
    ]
    for batch_id, (rows, expected_count) in enumerate(batches):
        for _ in range(2):
            sink(from_rows(spark, rows, schema), LoadId("feed", batch_id))
            assert sink.output.count() == expected_count
    sink.forget_released()
    assert collect_tuples(sink.waiting.read()) == [("b", "-")]


def test_buffered_rows_are_read_only_for_new_keys_and_pruned_once_emitted(
    spark, warehouse, monkeypatch
):
    schema = "key string, source string"
    scan_batch_ids = []
    sink = MatchingGroupsSink(
        warehouse.create_table("related", schema), "key", col("source") == "x"
    )
    for method in ("read", "scan"):
        original = getattr(sink.waiting, method)
        monkeypatch.setattr(
            sink.waiting,
            method,
            lambda original=original: scan_batch_ids.append(batch_id) or original(),
        )
    for batch_id in range(10):
        rows = [("a", "x" if batch_id in (5, 8) else "-"), ("a", "-"), ("b", "-")]
        sink(from_rows(spark, rows, schema), LoadId("feed", batch_id))
    assert set(scan_batch_ids) == {
        5,
        6,
    }, "batch 5 releases the key, and batch 6 prunes its rows"
    assert sink.output.count() == 20 and collect_multiset(sink.waiting.read()) == {
        ("b", "-"): 10
    }
