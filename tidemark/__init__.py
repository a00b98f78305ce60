"""tidemark: market-data analytics on Spark.

Trades and order books are normalized from topic messages and venue feeds,
kept as partitioned Parquet history, and analysed with DataFrame plans:
candles, top of book, depth ladders, fill prices and slippage, as-of joins of
trades to quotes, and a history-plus-live trade table. Batch and streaming
share the same column expressions.
"""

__all__ = ["session", "schemas"]
