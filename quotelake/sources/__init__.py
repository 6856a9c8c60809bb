"""Readers for the landed topic log, landed snapshots and the stored tables."""

from quotelake.sources.tables import read_table, table_path
from quotelake.sources.topic_log import read_topic_log, distinct_messages

__all__ = ["read_table", "table_path", "read_topic_log", "distinct_messages"]
