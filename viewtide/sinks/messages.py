"""Publishing the statistics messages.

Each message is the five-field JSON payload, unkeyed.  The Kafka sink sends
it with leader acknowledgement; the file sink writes the same payload, with
``window_end`` beside it, as JSON lines for replay and tests, under a name per
batch, so a retried batch rewrites its messages.

A topic can't be rewritten: a batch that is retried sends its messages again.
Kafka messages therefore carry two headers, ``window_end`` (ISO 8601, UTC) and
``message_id``, which is the same whenever a row of a tick is sent again, and
different for all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

MESSAGE_FILE_SCHEMA = T.StructType([T.StructField("window_end", T.TimestampType()), T.StructField("value", T.StringType())])


def kafka_writer_options(bootstrap_servers: str, topic: str, acks: str = "1") -> dict:
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": acks}


def kafka_messages(messages: DataFrame) -> DataFrame:
    """``key, value, headers`` of messages (window_end, value).

    A product on two equal location lines gives two equal messages of one tick;
    they are numbered, so both count.
    """
    tick = F.date_format(F.to_utc_timestamp("window_end", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    copies = messages.groupBy("window_end", "value").count()
    numbered = copies.select("window_end", "value", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
    message_id = F.md5(F.concat_ws("|", tick, "copy", "value"))
    headers = F.array(*[
        F.struct(F.lit(name).alias("key"), text.cast("binary").alias("value")) for name, text in (("window_end", tick), ("message_id", message_id))
    ])
    return numbered.select(F.lit(None).cast("string").alias("key"), "value", headers.alias("headers"))


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, acks: str = "1") -> None:
    """Send messages (window_end, value); needs the spark-sql-kafka package."""
    (
        kafka_messages(messages)
        .write.format("kafka")
        .options(**kafka_writer_options(bootstrap_servers, topic, acks))
        .save()
    )


def write_message_files(messages: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the messages as compressed JSON lines of (window_end, value).

    Neighbouring messages mostly differ in their tick alone and then take a few bytes each.
    """
    messages.select("window_end", "value").write.mode("overwrite").json(path, compression="gzip")


def console_messages(messages: DataFrame, rows: int = 20, checkpoint: str | None = None):
    """A console sink showing outgoing messages of a streaming DataFrame,
    up to ``rows`` per micro-batch (start it with ``.start()``)."""
    w = messages.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Messages written under ``path`` (any per-batch folders below it)."""
    return spark.read.schema(MESSAGE_FILE_SCHEMA).json(path).select("window_end", "value")
