"""Command line: run a job over stored tables, the live trade job, the mart
refresh or the alert check. Run it with ``python -m tradeflow`` or submit
this file with ``spark-submit tradeflow/__main__.py`` (package on the path):

    python -m tradeflow job topic_to_movers s3a://warehouse/tables --out s3a://out/movers
    python -m tradeflow stream --servers broker:9092 --trades s3a://raw/trades \\
        --metrics s3a://raw/metrics --checkpoints s3a://chk/trade-job
    python -m tradeflow refresh --raw-trades s3a://raw/trades --raw-metrics s3a://raw/metrics \\
        --marts s3a://marts
    python -m tradeflow alerts --marts s3a://marts --threshold 0.5
    python -m tradeflow lookup candles --marts s3a://marts --symbol btcusdt
    python -m tradeflow ingest --frames s3a://feed/frames --pairs s3a://config/pairs \\
        --servers broker:9092 --checkpoint s3a://chk/producer
    python -m tradeflow compact --archive s3a://raw/trades --into s3a://compacted/trades \\
        --day-column event_date --days 2026-03-14 2026-03-15
"""

from __future__ import annotations

import argparse
import logging
import sys
from datetime import date

from pyspark.sql import SparkSession

from tradeflow import operators as ops
from tradeflow import schemas
from tradeflow.plans import feed, metrics, refresh, replays, streams, topic, trades
from tradeflow.sources.feed import read_exchange_frames
from tradeflow.sources.tables import read_mart, read_table
from tradeflow.sources.topic import TopicSource
from tradeflow.streaming.compaction import compact_days
from tradeflow.streaming.job import StreamJobConfig, run_stream_pipeline
from tradeflow.streaming.sinks import TopicSink

# What can be looked up: the mart, and how its rows are found.
LOOKUPS = {
    "alerts": ("top_movers", lambda mart, args: ops.price_alerts(mart, args.threshold)),
    "candles": ("hourly_candles", lambda mart, args: ops.symbol_candles(mart, args.symbol, args.rows)),
    "heatmap": ("volume_heatmap", lambda mart, args: ops.symbol_heatmap(mart, args.symbol)),
    "movers": ("top_movers", lambda mart, args: ops.rank_movers(mart, args.rows)),
    "snapshot": ("top_movers", lambda mart, args: ops.live_snapshot(mart, args.threshold)),
    "symbols": ("top_movers", lambda mart, args: ops.list_symbols(mart)),
}

JOB_MODULES = (trades, metrics, topic, feed, streams, refresh, replays)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def session() -> SparkSession:
    spark = SparkSession.builder.appName("tradeflow").getOrCreate()
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradeflow")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run one job over a folder of stored tables")
    job.add_argument("name")
    job.add_argument("tables")
    job.add_argument("--out", help="write the result here as parquet; otherwise show it")
    job.add_argument("--rows", type=int, default=20)

    stream = sub.add_parser("stream", help="run the live trade job on a Kafka topic")
    stream.add_argument("--servers", required=True)
    stream.add_argument("--topic", default="market.trades.v1")
    stream.add_argument("--metrics-topic", default="market.metrics.v1")
    stream.add_argument("--trades", required=True, help="raw trades table")
    stream.add_argument("--metrics", required=True, help="raw metrics table")
    stream.add_argument("--checkpoints", required=True)
    stream.add_argument("--starting-offsets", default="latest")
    stream.add_argument("--min-partitions", type=int, default=None)
    stream.add_argument("--preview", action="store_true")

    ref = sub.add_parser("refresh", help="rebuild the staging views and the three marts")
    ref.add_argument("--raw-trades", required=True)
    ref.add_argument("--raw-metrics", required=True)
    ref.add_argument("--marts", required=True)

    alerts = sub.add_parser("alerts", help="check the movers for price spikes and log a report")
    alerts.add_argument("--marts", required=True)
    alerts.add_argument("--threshold", type=float, default=0.5)

    lookup = sub.add_parser("lookup", help="look up rows of the stored marts")
    lookup.add_argument("what", choices=sorted(LOOKUPS))
    lookup.add_argument("--marts", required=True)
    lookup.add_argument("--symbol", default="btcusdt")
    lookup.add_argument("--rows", type=int, default=24)
    lookup.add_argument("--threshold", type=float, default=0.5, help="percentage above which a change is an alert")

    ingest = sub.add_parser("ingest", help="publish the trades of tracked pairs from a stream of exchange frames")
    ingest.add_argument("--frames", required=True, help="folder that exchange frames arrive in")
    ingest.add_argument("--pairs", required=True, help="table of tracked pairs")
    ingest.add_argument("--servers", required=True)
    ingest.add_argument("--topic", default="market.trades.v1")
    ingest.add_argument("--checkpoint", required=True)

    compact = sub.add_parser("compact", help="merge the micro-batch files of closed days into a second table")
    compact.add_argument("--archive", required=True, help="raw trades or raw metrics table")
    compact.add_argument("--into", required=True)
    compact.add_argument("--day-column", choices=["event_date", "window_date"], default="event_date")
    compact.add_argument("--days", required=True, nargs="+", type=date.fromisoformat)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = session()

    if args.command == "job":
        result = find_job(args.name)(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.rows, truncate=False)
    elif args.command == "stream":
        config = StreamJobConfig(
            source=TopicSource(
                format="kafka", servers=args.servers, topic=args.topic, min_partitions=args.min_partitions
            ),
            trades_table=args.trades,
            metrics_table=args.metrics,
            metrics_sink=TopicSink(format="kafka", servers=args.servers, topic=args.metrics_topic),
            checkpoints=args.checkpoints,
            starting_offsets=args.starting_offsets,
            preview=args.preview,
        )
        run_stream_pipeline(spark, config)
    elif args.command == "refresh":
        written = refresh.refresh_marts(
            spark,
            read_table(spark, args.raw_trades, schema=schemas.RAW_TRADES),
            read_table(spark, args.raw_metrics, schema=schemas.RAW_METRICS),
            args.marts,
        )
        for mart, rows in written:
            logging.info("%s: %d rows", mart, rows)
    elif args.command == "alerts":
        ops.log_spike_report(ops.spike_report(read_mart(spark, args.marts, "top_movers"), args.threshold))
    elif args.command == "lookup":
        mart, find = LOOKUPS[args.what]
        find(read_mart(spark, args.marts, mart), args).show(args.rows, truncate=False)
    elif args.command == "ingest":
        frames = read_exchange_frames(spark, args.frames, stream=True)
        pairs = read_table(spark, args.pairs, schema=schemas.TRACKED_PAIRS)
        sink = TopicSink(format="kafka", servers=args.servers, topic=args.topic)
        feed.ingest_exchange_feed(frames, pairs, sink, args.checkpoint).awaitTermination()
    elif args.command == "compact":
        compact_days(spark, args.archive, args.into, args.day_column, args.days)
    return 0


if __name__ == "__main__":
    sys.exit(main())
