"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds the desk's Parquet tables (``minute_bars``, ``bar_lines``,
``fills``, ``watchlists``).  Jobs that write results put them in a new folder
under the shared folder named by ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.plans import (
    averages,
    baskets,
    checks,
    contracts,
    coverage,
    desk,
    exports,
    history,
    liquidity,
    lots,
    model,
    moves,
    quality,
    ranges,
    rankings,
    repairs,
    returns,
    signals,
    suggestions,
    volumes,
)
from tickerflow.session import new_work_dir
from tickerflow.sources import bar_files, catalog, ingest
from tickerflow.sources.tables import (
    load_bar_lines,
    load_bars,
    load_calendar,
    load_corrections,
    load_fills,
    load_watchlists,
    table_path,
)
from tickerflow.streaming import deliveries, rollup, silence
from tickerflow.streaming import signals as stream_signals

# Symbol of the index future that the desk inspects most.
INDEX_FUTURE = "ORVAFUT"


# Moving averages and signals


def intraday_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    return averages.intraday_ma(load_bars(spark, data_dir), 10)


def entry_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.entry_signals(load_bars(spark, data_dir))


def exit_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.exit_signals(load_bars(spark, data_dir))


def intraday_signal_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.intraday_signal_states(load_bars(spark, data_dir))


def intraday_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.intraday_crossovers(load_bars(spark, data_dir))


def daily_ma_10(spark: SparkSession, data_dir: str) -> DataFrame:
    return averages.daily_ma(load_bars(spark, data_dir), 10)


def daily_ma_30(spark: SparkSession, data_dir: str) -> DataFrame:
    return averages.daily_ma(load_bars(spark, data_dir), 30)


def daily_signals_10(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.daily_signals(load_bars(spark, data_dir), 10)


def daily_signals_30(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.daily_signals(load_bars(spark, data_dir), 30)


def compare_ma_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.compare_ma_windows(load_bars(spark, data_dir), (10, 30))


# Inspection and coverage


def preview_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.preview(load_bars(spark, data_dir), 20)


def preview_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.preview_ticker(load_bars(spark, data_dir), INDEX_FUTURE, 10)


def bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.bar_counts(load_bars(spark, data_dir), 10)


def trading_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.trading_span(load_bars(spark, data_dir))


def basket_trading_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.basket_trading_span(load_bars(spark, data_dir), load_watchlists(spark, data_dir))


def first_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.first_day_bars(load_bars(spark, data_dir))


def ticker_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.ticker_rollup(load_bars(spark, data_dir))


def ticker_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.ticker_day_rollup(load_bars(spark, data_dir))


# Rankings


def volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.volume_stats(load_bars(spark, data_dir))


def average_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.average_volume(load_bars(spark, data_dir), INDEX_FUTURE)


def highest_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.highest_priced(load_bars(spark, data_dir), 10)


def lowest_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.lowest_priced(load_bars(spark, data_dir), 10)


def highest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.highest_volume(load_bars(spark, data_dir), 10)


def lowest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.lowest_volume(load_bars(spark, data_dir), 10)


def most_liquid(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.most_liquid(load_bars(spark, data_dir), 10)


def least_liquid(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.least_liquid(load_bars(spark, data_dir), 10)


def top_range_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_range_tickers(load_bars(spark, data_dir), 3)


# Ranges


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.daily_range(load_bars(spark, data_dir))


def monthly_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.monthly_range(load_bars(spark, data_dir))


def top_daily_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.top_daily_ranges(load_bars(spark, data_dir), 10)


def basket_top_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.basket_top_ranges(load_bars(spark, data_dir), load_watchlists(spark, data_dir), 10)


def basket_top_range_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.basket_top_range_pct(load_bars(spark, data_dir), load_watchlists(spark, data_dir), 10)


def market_top_range_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.market_top_range_pct(load_bars(spark, data_dir), 10)


# Returns


def ticker_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.ticker_endpoints(load_bars(spark, data_dir))


def absolute_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.absolute_increase(load_bars(spark, data_dir), load_watchlists(spark, data_dir))


def percent_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.percent_increase(load_bars(spark, data_dir), load_watchlists(spark, data_dir))


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.top_gainers(load_bars(spark, data_dir), "20141218", "20151001", 20)


def watchlist_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.watchlist_returns(load_bars(spark, data_dir), load_watchlists(spark, data_dir))


def top_range_basket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.top_range_basket_report(load_bars(spark, data_dir), 3)


# Liquidity, fills and checks


def bar_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return liquidity.bar_liquidity(load_bars(spark, data_dir))


def signal_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return liquidity.signal_liquidity(load_bars(spark, data_dir), order_value=1_000_000.0)


def slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    return liquidity.slippage(load_fills(spark, data_dir))


def slippage_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return liquidity.slippage_by_ticker(load_fills(spark, data_dir))


def fill_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return liquidity.fill_liquidity(load_fills(spark, data_dir), load_bars(spark, data_dir))


def bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bar_quality(load_bars(spark, data_dir))


def watchlist_unknown_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.watchlist_unknown_tickers(load_watchlists(spark, data_dir), load_bars(spark, data_dir))


# Exports


def export_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_liquidity(spark, load_bars(spark, data_dir), new_work_dir(spark, "liquidity"))


def export_top_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_top_ranges(spark, load_bars(spark, data_dir), new_work_dir(spark, "top_ranges"))


def export_daily_ma_10(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_daily_ma(spark, load_bars(spark, data_dir), new_work_dir(spark, "daily_ma_10"), 10)


def export_daily_ma_30(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_daily_ma(spark, load_bars(spark, data_dir), new_work_dir(spark, "daily_ma_30"), 30)


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_work_dir(spark, "publish")
    return exports.publish_results(
        spark, load_bars(spark, data_dir), f"{base}/source", f"{base}/publish", f"{base}/backup"
    )


def export_daily_signal_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_daily_signal_chart(spark, load_bars(spark, data_dir), new_work_dir(spark, "signal_chart"))


def export_intraday_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_intraday_chart(spark, load_bars(spark, data_dir), new_work_dir(spark, "intraday_chart"))


# Delivered files, catalog and loads


def read_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_files.parse_bar_lines(bar_files.latest_deliveries(load_bar_lines(spark, data_dir)))


def apply_bar_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = bar_files.latest_deliveries(load_bar_lines(spark, data_dir))
    return bar_files.apply_bar_schema(bar_files.positional_text(lines, 9))


def infer_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands each file's latest delivery as a file, then discovers and publishes its columns.

    The table is ``market.bar_files_raw`` over the landed folder.
    """
    lines = bar_files.latest_deliveries(load_bar_lines(spark, data_dir))
    base = new_work_dir(spark, "landing")
    # The landed files themselves: a folder per file name, whose parts hold its lines in order.
    (
        lines.repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .text(f"{base}/files")
    )
    columns = catalog.publish_inferred_table(
        spark, f"{base}/files", "market", "bar_files_raw", database_location=f"{base}/market.db"
    )
    return spark.createDataFrame(columns, "position int, column_name string, data_type string")


def catalog_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_work_dir(spark, "catalog")
    table = catalog.register_table(
        spark, table_path(data_dir, "minute_bars"), "market", "bars", database_location=f"{base}/market.db"
    )
    databases, tables = catalog.list_tables(spark, "market")
    if "market" not in databases or "bars" not in tables:
        raise RuntimeError("market.bars is not listed after registration")
    return table


def ingest_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = read_bar_lines(spark, data_dir)
    return ingest.ingest_bars(spark, parsed, f"{new_work_dir(spark, 'ingest')}/bars")


def profile_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_files.profile_lines(load_bar_lines(spark, data_dir))


def sync_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the incremental load twice over the landed lines; the rerun must add nothing."""
    base = new_work_dir(spark, "sync")
    source, glob = deliveries.landing_source(spark, table_path(data_dir, "bar_lines"))
    deliveries.sync_bar_files(spark, source, f"{base}/bars", f"{base}/state", glob)
    return deliveries.sync_bar_files(spark, source, f"{base}/bars", f"{base}/state", glob)


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the rollup up to date, compacts it, then restarts on the same checkpoint."""
    base = new_work_dir(spark, "stream_rollup")
    source, glob = deliveries.landing_source(spark, table_path(data_dir, "bar_lines"))
    rollup.stream_daily_rollup(spark, source, base, glob)
    rollup.compact_rollup(spark, base)
    return rollup.stream_daily_rollup(spark, source, base, glob)


def stream_intraday_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the signals up to date, then restarts on the same checkpoint, which adds nothing."""
    base = new_work_dir(spark, "stream_signals")
    source, glob = deliveries.landing_source(spark, table_path(data_dir, "bar_lines"))
    stream_signals.stream_intraday_signals(spark, source, base, glob=glob)
    return stream_signals.stream_intraday_signals(spark, source, base, glob=glob)


def price_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.price_direction_model(load_bars(spark, data_dir))


# Repairs, trades and reports


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.clean_bars(load_bars(spark, data_dir), load_corrections(spark, data_dir))


def redelivery_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.redelivery_repairs(load_bar_lines(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.missing_trading_days(load_bars(spark, data_dir), load_calendar(spark, data_dir))


def signal_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.signal_trades(load_bars(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.signal_backtest(load_bars(spark, data_dir))


def desk_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books the usable fills; the others go to a table of their own."""
    used, aside = desk.split_fills(load_fills(spark, data_dir))
    aside.write.parquet(f"{new_work_dir(spark, 'desk_profit')}/set_aside")
    return desk.desk_profit(used, load_bars(spark, data_dir), load_calendar(spark, data_dir))


def client_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "briefing")
    return desk.client_briefing(spark, read_bar_lines(spark, data_dir), load_watchlists(spark, data_dir), folder)


def contract_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.contract_series(clean_bars(spark, data_dir))


def lot_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.lot_profit(load_fills(spark, data_dir), new_work_dir(spark, "lot_profit"))


def volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps a summary per ticker and day in a table and makes the months from it."""
    path = f"{new_work_dir(spark, 'volumes')}/daily_sketches"
    volumes.daily_volume_sketches(load_bars(spark, data_dir)).write.parquet(path)
    return volumes.monthly_volume_quantiles(spark.read.parquet(path))


def ticker_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggestions.ticker_suggestions(load_watchlists(spark, data_dir), load_bars(spark, data_dir))


def feed_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watches the whole feed, then restarts on the same checkpoint, which changes nothing."""
    base = new_work_dir(spark, "silence")
    source, glob = deliveries.landing_source(spark, table_path(data_dir, "minute_bars"))
    silence.feed_silence_alerts(spark, source, base, glob)
    return silence.feed_silence_alerts(spark, source, base, glob)


def range_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.range_regimes(load_bars(spark, data_dir))


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.similar_days(load_bars(spark, data_dir), load_calendar(spark, data_dir))


def walk_forward_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.walk_forward_windows(load_bars(spark, data_dir))


def co_moving_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return moves.co_moving_tickers(load_bars(spark, data_dir))


def basket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_history(load_watchlists(spark, data_dir), load_bars(spark, data_dir), load_calendar(spark, data_dir))


def execution_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return liquidity.execution_costs(load_fills(spark, data_dir), load_bars(spark, data_dir))
