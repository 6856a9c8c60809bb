"""quotelake: Spark jobs for market-quote data.

Landed market-API snapshots are split into one message per asset on per-asset
topics; topic messages are decoded into typed quotes that feed an append-only
price history, a latest-quote-per-asset table, data-quality audits and price
analytics. Every transform is a ``DataFrame -> DataFrame`` function, so the same
code serves batch reads of the landed log and Structured Streaming.
"""

__all__ = ["schemas", "session"]
