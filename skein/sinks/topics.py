"""Appending rows to a message topic as JSON or CSV text.

``topic_messages`` builds the ``key``/``value`` columns a Kafka sink expects;
``start_topic_stream`` starts the streaming write (it needs the Kafka connector
package).  Topic delivery is at-least-once: a retried micro-batch may send its
messages again, so consumers deduplicate on the message content or key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_messages(df: DataFrame, value_cols: list[str], key_col: str | None = None, fmt: str = "json") -> DataFrame:
    """``key`` and ``value`` text columns: the value is a JSON object (or a CSV line)
    of ``value_cols``."""
    body = F.struct(*[F.col(c) for c in value_cols])
    value = F.to_json(body) if fmt == "json" else F.to_csv(body)
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    return df.select(key.alias("key"), value.alias("value"))


def start_topic_stream(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Start appending ``df`` (with key and value columns) to ``topic``."""
    return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
