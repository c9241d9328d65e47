"""tradeflow: market-trade analytics on Spark, in batch and as a stream.

Operators are plain ``DataFrame -> DataFrame`` functions shared by batch and
Structured Streaming plans; sources and sinks sit at the edges.
"""

__version__ = "0.1.0"
