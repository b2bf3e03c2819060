"""The table-ready message topic: matching, decoding, fan-out and hourly counts.

Messages are UTF-8 strings `message_<table_name>` announcing that a table is
ready.  Each function takes a streaming (or batch) DataFrame with the
broker's columns (partition, offset, key, value, topic, timestamp) so the
same logic runs on a Kafka source, a file source or a static table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotally.plans.load_log import is_success
from depotally.streaming.runner import all_batches, run_until_caught_up, write_batch

READY_TOPIC = "dl_table_ready"
MESSAGE_PREFIX = "message_"
# Characters a table name may not contain: control characters and Unicode
# white space (code points U+0000-U+0020, U+007F-U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).  `\z` anchors at the
# very end: `$` would also accept a name followed by one final line break.
NAME_PATTERN = (r"^message_[^\x{0}-\x{20}\x{7F}-\x{A0}\x{1680}\x{2000}-\x{200A}"
                r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z")


def ready_message(table_name: Column) -> Column:
    return F.concat(F.lit(MESSAGE_PREFIX), table_name)


def decoded(value: str = "value") -> Column:
    """The message text; valid only where `valid_utf8` holds."""
    return F.col(value).cast("string")


def valid_utf8(value: str = "value") -> Column:
    return F.is_valid_utf8(F.col(value).cast("string"))


def match_messages(messages: DataFrame, expected: str, topic: str = READY_TOPIC) -> DataFrame:
    """Messages of `topic` whose bytes equal the UTF-8 encoding of `expected`.

    Comparing bytes makes case, spaces and line ends significant, and a value
    that is not valid UTF-8 can never match.  Repeats are kept.
    """
    hit = (F.col("topic") == topic) & (F.col("value") == F.encode(F.lit(expected), "UTF-8"))
    return messages.where(hit).select("partition", "offset", "timestamp",
                                      F.lit(expected).alias("message"))


def classify_messages(messages: DataFrame, topic: str = READY_TOPIC) -> DataFrame:
    """Messages of `topic` with the table they name, NULL when malformed.

    Good: valid UTF-8, the exact lower-case prefix, and a non-empty rest
    without white space or control characters.
    """
    text = decoded()
    good = valid_utf8() & text.rlike(NAME_PATTERN)
    name = F.when(good, F.substring(text, len(MESSAGE_PREFIX) + 1, 1 << 30))
    return messages.where(F.col("topic") == topic).withColumn("table_name", name)


def good_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("table_name").isNotNull()).select(
        "partition", "offset", "timestamp", "table_name")


def bad_messages(classified: DataFrame) -> DataFrame:
    """Malformed messages with their raw bytes, for quarantine."""
    return classified.where(F.col("table_name").isNull()).select(
        "partition", "offset", "timestamp", "topic", "key", "value")


def fan_out(loads: DataFrame, edges: DataFrame) -> DataFrame:
    """One ready message per direct consumer of each successful load row.

    Repeated edges count once; repeated success rows repeat their messages.
    The edge table is static and small next to the log stream.
    """
    consumers = edges.select(F.col("table_name_before").alias("table_name"),
                             F.col("table_name_after").alias("consumer")).distinct()
    return (loads.where(is_success()).join(consumers, "table_name")
            .select("table_name", "cob_dt", ready_message(F.col("consumer")).alias("value")))


def hourly_counts(messages: DataFrame, lateness: str = "1 hour", topic: str = READY_TOPIC) -> DataFrame:
    """Good ready messages per table and event-time hour.

    A window is final once the watermark (latest timestamp seen minus
    `lateness`) passes its end; messages arriving after that are dropped.
    """
    session_tz = messages.sparkSession.conf.get("spark.sql.session.timeZone")
    # broker timestamps are zoneless UTC; the watermark needs them as instants
    instant = F.from_utc_timestamp(F.col("timestamp").cast("timestamp"), session_tz)
    good = good_messages(classify_messages(messages, topic)).withColumn("timestamp", instant)
    return (good.withWatermark("timestamp", lateness)
            .groupBy(F.window("timestamp", "1 hour"), "table_name")
            .agg(F.count(F.lit(1)).alias("messages"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "table_name", "messages"))


# -- stream jobs --------------------------------------------------------------------------

def run_match(messages: DataFrame, expected: str, sink: str, checkpoint: str) -> None:
    """Append matches to a Parquet sink; the file sink commits each batch exactly once."""
    writer = match_messages(messages, expected).writeStream.format("parquet").option("path", sink)
    run_until_caught_up(writer, checkpoint)


def run_decode(messages: DataFrame, sink: str, quarantine: str, checkpoint: str) -> None:
    """Write good messages to `sink` and malformed ones, raw, to `quarantine`."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        classified = batch.cache()
        try:
            write_batch(good_messages(classified), sink, batch_id)
            write_batch(bad_messages(classified), quarantine, batch_id)
        finally:
            classified.unpersist()

    writer = classify_messages(messages).writeStream.foreachBatch(each_batch)
    run_until_caught_up(writer, checkpoint)


def run_fan_out(loads: DataFrame, edges: DataFrame, sink: str, checkpoint: str) -> None:
    """Write ready messages, value encoded as UTF-8 bytes, to the message sink."""
    out = fan_out(loads, edges).withColumn("value", F.encode("value", "UTF-8"))
    run_until_caught_up(out.writeStream.format("parquet").option("path", sink), checkpoint)


def run_hourly_counts(messages: DataFrame, sink: str, checkpoint: str, lateness: str = "1 hour") -> None:
    writer = (hourly_counts(messages, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", sink))
    run_until_caught_up(writer, checkpoint)


def read_sink(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_batches(spark, path: str) -> DataFrame:
    return all_batches(spark.read.parquet(path))
