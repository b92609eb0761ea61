"""Sessions kept by the stream equal those of the whole log, however visits fall into micro-batches."""

import datetime
import random

from logloom.plans import weblog
from logloom.session import run_dir
from logloom.streaming.sessions import SessionStore, access_sessions_stream, session_batch_handler


def made_up_log(seed, visits):
    """Access lines of a few made-up addresses, one of them busy."""
    rng, start = random.Random(seed), datetime.datetime(2026, 3, 2)
    for offset in range(visits):
        time = start + datetime.timedelta(minutes=rng.randrange(0, 2000))
        ip = rng.choice(["10.0.0.1"] * 3 + ["10.0.0.2", "10.0.0.3", "x"])
        yield "t", 0, offset, f'{ip} - - [{time:%d/%b/%Y:%H:%M:%S} +0800] "GET /{rng.randrange(4)} HTTP/1.1" 200 5 "-" "agent"'


def test_sessions_for_any_order_of_visits(spark):
    rows = list(made_up_log(3, 220))
    schema = "topic string, partition int, offset bigint, value string"
    expected = sorted(map(tuple, weblog.sessionize(weblog.access_records(spark.createDataFrame(rows, schema))).collect()))
    store = SessionStore(run_dir(spark, "sessions"))
    handle = session_batch_handler(spark, store, "checkpoint")
    random.Random(4).shuffle(rows)
    for i in range(6):
        replayed = rows[:40 * i:7]
        handle(spark.createDataFrame(rows[40 * i:40 * i + 40] + replayed, schema), i)
        if i == 2:
            handle(spark.createDataFrame(rows[40 * i:40 * i + 40] + replayed, schema), i)  # delivered again after a failure
    assert sorted(map(tuple, store.sessions(spark).collect())) == expected


def test_stream_equals_the_whole_log(spark, sf001):
    found, expected = access_sessions_stream(spark, sf001), weblog.access_sessions(spark, sf001)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
