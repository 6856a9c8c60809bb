"""Adapters for the production targets: a message broker, a relational database
and a search index. They build the writer options the public Spark connectors
take; the connectors themselves (Kafka, a JDBC driver, Elasticsearch-Hadoop)
must be on the cluster's classpath. Credentials come from the caller, never
from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_kafka_records(messages: DataFrame, key_from_id: bool = False) -> DataFrame:
    """``topic`` / ``value`` (and optionally ``key``) columns for ``write.format("kafka")``."""
    cols = [F.col("topic"), F.col("value")]
    if key_from_id:
        cols.append(F.encode(F.regexp_replace(F.col("topic"), "^crypto_", ""), "UTF-8").alias("key"))
    return messages.select(*cols)


def write_kafka(messages: DataFrame, servers: str) -> None:
    """Publish rows with a ``topic`` column, each to its own topic; returns after the flush."""
    to_kafka_records(messages).write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def write_jdbc_append(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a relational table, creating it when absent (existing rows stay)."""
    rows.write.jdbc(url=url, table=table, mode="append", properties=properties)


def elasticsearch_upsert_options(index: str, key: str = "currency", nodes: str = "localhost:9200") -> dict[str, str]:
    """Options for a partial-update upsert by ``key`` (null fields are left out of the update)."""
    return {
        "es.nodes": nodes,
        "es.resource": index,
        "es.mapping.id": key,
        "es.write.operation": "upsert",
        "es.spark.dataframe.write.null": "false",
    }
