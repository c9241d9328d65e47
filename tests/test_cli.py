"""The command line runs jobs, the mart refresh and the alert check."""

import logging

from tradeflow.__main__ import main
from tradeflow.plans import metrics
from tradeflow.schemas import MARTS
from tradeflow.sources.tables import read_mart
from tradeflow.storage import new_work_dir


def test_job_writes_its_result(spark, tables):
    out = new_work_dir(spark, "cli-job")
    assert main(["job", "rank_movers", tables, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_refresh_and_alerts(spark, tables, caplog):
    marts = new_work_dir(spark, "cli-marts")
    raw_trades = f"{tables}/trade_archive.parquet"
    raw_metrics = f"{tables}/window_archive.parquet"
    assert main(["refresh", "--raw-trades", raw_trades, "--raw-metrics", raw_metrics, "--marts", marts]) == 0
    assert {p for p in ("hourly_candles", "volume_heatmap", "top_movers") if spark.read.parquet(f"{marts}/{p}").count()}
    with caplog.at_level(logging.INFO):
        assert main(["alerts", "--marts", marts]) == 0
        assert main(["alerts", "--marts", marts, "--threshold", "1e9"]) == 0
    said = [r.getMessage() for r in caplog.records]
    assert any("VWAP:" in line for line in said) and any("No spikes" in line for line in said)


def test_lookups_read_the_stored_marts(spark, tables, capsys):
    marts = new_work_dir(spark, "cli-lookups")
    raw = [f"{tables}/{name}.parquet" for name in ("trade_archive", "window_archive")]
    for _ in range(2):  # the second refresh replaces the first
        assert main(["refresh", "--raw-trades", raw[0], "--raw-metrics", raw[1], "--marts", marts]) == 0
    for name in MARTS:
        mart = read_mart(spark, marts, name)
        stored = spark.read.parquet(f"{marts}/{name}")
        assert dict(mart.dtypes) == dict(stored.dtypes) and mart.columns == stored.columns
    assert read_mart(spark, marts, "top_movers").count() == metrics.top_movers(spark, tables).count()
    for what in ("alerts", "candles", "heatmap", "movers", "symbols"):
        assert main(["lookup", what, "--marts", marts]) == 0
        assert "symbol" in capsys.readouterr().out
