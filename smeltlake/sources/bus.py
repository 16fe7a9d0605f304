"""The message stream, read from its oldest record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit

from smeltlake.sources.feeds import BUS_RECORDS, FILES_PER_BATCH
from smeltlake.storage.files import create_file_stream_reader

KAFKA_PREFIX = "kafka://"


def read_bus(spark: SparkSession, stream_name: str | None) -> DataFrame:
    """Stream records with a partition key, a sequence number, an arrival time and binary data.

    Args:
        stream_name: `kafka://<servers>/<topic>`, which needs Spark's Kafka connector, or a folder
            to which a delivery service writes the records as Parquet files.
    """
    if not stream_name or not stream_name.strip():
        raise ValueError("the name of the message stream is required")
    if stream_name.startswith(KAFKA_PREFIX):
        servers, _, topic = stream_name.removeprefix(KAFKA_PREFIX).partition("/")
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", servers
        )
        return from_kafka(
            reader.options(subscribe=topic, startingOffsets="earliest").load()
        )
    return (
        create_file_stream_reader(spark, FILES_PER_BATCH)
        .schema(BUS_RECORDS.ddl)
        .parquet(stream_name, recursiveFileLookup=True)
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records to the common envelope schema. The sequence number combines the partition and offset."""
    return records.select(
        coalesce(col("key").cast("string"), lit("")).alias("partition_key"),
        format_string("%d%019d", "partition", "offset").alias("sequence_number"),
        col("timestamp").alias("arrival_timestamp"),
        col("value").alias("data"),
    )
