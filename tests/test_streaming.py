from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from depotally.streaming import  messages


def _split_copy(spark, src: str, name: str, folder: str, parts: int) -> list[str]:
    """Write a table as `parts` files of a folder, returning their names in order."""
    rows = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    staged = os.path.join(folder, "_staged")
    rows.repartition(parts).write.parquet(staged)
    return sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))


def _stream_in_steps(spark, src, name, scratch, parts=3):
    """A folder source fed one file at a time, to exercise restarts."""
    staged = os.path.join(scratch, "_staged")
    files = _split_copy(spark, src, name, scratch, parts)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    schema = spark.read.parquet(os.path.join(src, f"{name}.parquet")).schema
    for f in files:
        shutil.copy(os.path.join(staged, f), os.path.join(source, f))
        yield spark.readStream.schema(schema).parquet(source)


def test_decode_quarantine_keeps_raw_bytes(spark, scratch):
    rows = spark.createDataFrame([
        (0, 1, None, b"message_crt_cif", "dl_table_ready"),
        (0, 2, None, b"mesage_crt_cif", "dl_table_ready"),      # misspelt prefix
        (0, 3, None, b"message_crt_cif\n", "dl_table_ready"),   # trailing newline
        (0, 4, None, b"message_\xff\xfe", "dl_table_ready"),    # invalid UTF-8
        (0, 5, None, b"MESSAGE_CRT_CIF", "dl_table_ready"),
        (0, 6, None, b"message_crt_cif", "dl_audit"),           # other topic
    ], "partition int, offset bigint, key binary, value binary, topic string").withColumn(
        "timestamp", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    classified = messages.classify_messages(rows)
    assert [r.offset for r in messages.good_messages(classified).collect()] == [1]
    bad = {r.offset: bytes(r.value) for r in messages.bad_messages(classified).collect()}
    assert bad == {2: b"mesage_crt_cif", 3: b"message_crt_cif\n", 4: b"message_\xff\xfe",
                   5: b"MESSAGE_CRT_CIF"}
    assert [r.offset for r in messages.match_messages(rows, "message_crt_cif").collect()] == [1]


def test_hourly_counts_drop_messages_after_the_lateness_bound(spark, scratch):
    """Messages made up for the test: two files, the second with one late and one timely message."""
    import datetime as dt
    schema = "partition int, offset bigint, key binary, value binary, topic string, timestamp timestamp_ntz"
    source, sink, chk = (os.path.join(scratch, n) for n in ("src", "out", "chk"))

    def batch(rows, name):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(source, name))

    def msg(offset, hour, minute):
        return (0, offset, None, b"message_crt_cif", "dl_table_ready", dt.datetime(2024, 1, 1, hour, minute))

    batch([msg(1, 8, 10), msg(2, 8, 50), msg(3, 10, 30)], "a")
    stream = spark.readStream.schema(schema).parquet(os.path.join(source, "*"))
    messages.run_hourly_counts(stream, sink, chk)
    batch([msg(4, 8, 20), msg(5, 9, 40), msg(6, 12, 5)], "b")      # 08:20 is past the bound
    stream = spark.readStream.schema(schema).parquet(os.path.join(source, "*"))
    messages.run_hourly_counts(stream, sink, chk)
    got = {(r.window_start.hour, r.messages) for r in spark.read.parquet(sink).collect()}
    assert (8, 2) in got and (9, 1) in got
