"""Sources: stored tables, the trade topic and the exchange feed."""

from tradeflow.sources.tables import read_table, table_path
from tradeflow.sources.topic import TopicSource, read_trade_stream, read_trade_records
from tradeflow.sources.feed import read_exchange_frames

__all__ = [
    "read_table",
    "table_path",
    "TopicSource",
    "read_trade_stream",
    "read_trade_records",
    "read_exchange_frames",
]
