"""Publishing messages to the edit topic.

With the Kafka connector on the classpath the topic is a Kafka topic; without it the same rows can be
written to any file format, which keeps the job usable offline. Spark's Kafka writer flushes its
producer before a task finishes, so every message is sent when the write returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(values: DataFrame) -> DataFrame:
    """Keyless broker records from a ``value`` text column."""
    return values.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish(values: DataFrame, topic: str, fmt: str = "kafka", path: str | None = None, **options: str) -> None:
    """Send one keyless message per row to ``topic``.

    ``fmt="kafka"`` needs ``kafka.bootstrap.servers`` in ``options``. Any other format appends the
    records, with the topic name as a column, under ``path``.
    """
    records = as_messages(values)
    if fmt == "kafka":
        records.write.format("kafka").option("topic", topic).options(**options).save()
    else:
        records.withColumn("topic", F.lit(topic)).write.mode("append").format(fmt).options(**options).save(path)
