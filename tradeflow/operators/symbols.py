"""The subscription list of tracked pairs and the filter it drives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The pairs tracked when no subscription list is given, configured in lower case.
DEFAULT_PAIRS = ["btcusdt", "ethusdt", "bnbusdt", "solusdt", "xrpusdt", "dogeusdt"]


def tracked_symbols(pairs: DataFrame, column: str = "pair") -> DataFrame:
    """Distinct tracked symbols: configured pairs upper-cased, without the white space around them."""
    trimmed = F.regexp_replace(F.col(column), "(?U)^\\s+|\\s+$", "")
    return pairs.select(F.upper(trimmed).alias("symbol")).where(F.col("symbol").isNotNull()).distinct()


def select_symbols(trades: DataFrame, pairs: DataFrame | list[str] | None = None) -> DataFrame:
    """Keep the trades of tracked pairs; stored symbols are not altered.

    ``pairs`` is a subscription table (column ``pair``) or a list of pairs;
    case and surrounding white space of a configured pair do not matter. The
    pairs are semi-joined, which Spark broadcasts when their size allows.
    """
    if not isinstance(pairs, DataFrame):
        rows = [(p,) for p in (DEFAULT_PAIRS if pairs is None else pairs)]
        pairs = trades.sparkSession.createDataFrame(rows, "pair string")
    tracked = tracked_symbols(pairs).withColumnRenamed("symbol", "tracked_symbol")
    return trades.join(tracked, F.col("symbol") == F.col("tracked_symbol"), "left_semi")
