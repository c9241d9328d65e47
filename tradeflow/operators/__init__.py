"""DataFrame operators of the trade pipeline, shared by batch and stream plans."""

from tradeflow.operators.bars import turnover_bars
from tradeflow.operators.cleaning import clean_metrics, clean_trades, rejected_trades
from tradeflow.operators.marts import hourly_candles, top_movers, volume_heatmap
from tradeflow.operators.messages import (
    decode_metric_messages,
    decode_trade_messages,
    dedupe_topic_messages,
    encode_metric_messages,
    encode_trade_messages,
    normalize_exchange_trades,
    quarantine_records,
    rejected_frames,
    undecodable_records,
)
from tradeflow.operators.offsets import lost_records
from tradeflow.operators.quantiles import price_quantiles, price_sketches
from tradeflow.operators.repair import dedupe_metrics_archive, dedupe_trade_archive
from tradeflow.operators.serving import (
    latest_candles_per_symbol,
    list_symbols,
    live_snapshot,
    log_spike_report,
    price_alerts,
    rank_movers,
    spike_report,
    symbol_candles,
    symbol_heatmap,
)
from tradeflow.operators.signals import alert_backtest, movers_history, trade_vwap_signals
from tradeflow.operators.symbols import select_symbols, tracked_symbols
from tradeflow.operators.windows import finalized_by_watermark, late_trades, watermark_bound, window_metrics

__all__ = [name for name in dir() if not name.startswith("_")]
