"""Jobs whose result plain SQL states, against that SQL run in DuckDB."""

import pytest

from quotelake.plans import analytics, audits
from tests.compare import assert_same, duck

CASES = [
    (audits.offset_gap_audit, audits.OFFSET_GAPS_SQL),
    (audits.partition_order_check, audits.PARTITION_BACKSTEPS_SQL),
    (audits.duplicate_message_report, audits.DUPLICATE_VALUES_SQL),
    (audits.symbol_collisions, audits.SYMBOL_COLLISIONS_SQL),
    (audits.topic_compaction, audits.TOPIC_COMPACTION_SQL),
    (audits.history_dedup, audits.HISTORY_COPIES_SQL),
    (audits.latest_from_history, audits.LATEST_FROM_HISTORY_SQL),
    (analytics.approx_heavy_topics, analytics.HEAVY_TOPICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, scale):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), duck(root, sql))
