"""Signal outcome labelling: what happened after each EMA20 crossover.

Each crossover starts a *setup* that lasts until the bar before the next
crossover in the same direction (which replaces it, even if entered) or to the
end of the data.  Because setups never overlap, every step is a running window
over the ticker's bars, with no loop:

1. carry the latest signal's date, trigger and stop forward;
2. count entry candidates since the signal: the first one is the entry;
3. carry the entry price forward and flag exit bars from the entry bar on;
4. per setup, take the earliest exit.

All windows share one partitioning by ticker and one sort by date, and the
per-setup aggregate groups by (ticker, signal_date), which that partitioning
already satisfies, so the labelling costs a single shuffle of the features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _label(features: DataFrame, long: bool, reward: float, as_written: bool = False) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy("trade_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("ticker")
    sig = F.col("cross_above") if long else F.col("cross_below")
    level = F.col("high") if long else F.col("low")

    def carried(value: Column) -> Column:
        return F.last(F.when(sig, value), ignorenulls=True).over(upto)

    df = features.select("ticker", "trade_date", "open", "high", "low", "close", "ema20", sig.alias("_sig"))
    sig = F.col("_sig")
    df = df.withColumns(
        {
            "signal_date": carried(F.col("trade_date")),
            "trigger": carried(level),
            "stop": carried(F.col("ema20")),
            "_last_signal": F.max(F.when(sig, F.col("trade_date"))).over(whole),
        }
    )
    in_setup = F.col("signal_date").isNotNull()
    if long:
        cand = in_setup & ~sig & (F.col("high") > F.col("trigger"))
        fill = F.greatest(F.col("open"), F.col("trigger"))
    else:
        # The literal short rule enters when the low is *above* the trigger.
        broke = F.col("low") > F.col("trigger") if as_written else F.col("low") < F.col("trigger")
        cand = in_setup & ~sig & broke
        fill = F.least(F.col("open"), F.col("trigger"))
    df = df.withColumn("_cand", cand.cast("int"))
    df = df.withColumn("_cands", F.sum("_cand").over(upto))
    df = df.withColumn("_cands_before", F.last(F.when(sig, F.col("_cands")), ignorenulls=True).over(upto))
    n_in_setup = F.col("_cands") - F.col("_cands_before")
    is_entry = (F.col("_cand") == 1) & (n_in_setup == 1)
    df = df.withColumns(
        {
            "_entered": in_setup & (n_in_setup >= 1),
            "_entry_date": F.last(F.when(is_entry, F.col("trade_date")), ignorenulls=True).over(upto),
            "_entry_price": F.last(F.when(is_entry, fill), ignorenulls=True).over(upto),
        }
    )
    target = F.col("_entry_price") + (F.col("_entry_price") - F.col("stop")) * F.lit(float(reward))
    df = df.withColumn("_target", F.when(F.col("_entered"), target))
    if long:
        hit_target = F.col("high") > F.col("_target")
        hit_stop = F.col("close") < F.col("stop")
    else:
        # The literal short rule takes profit when the low is *above* the target.
        hit_target = F.col("low") > F.col("_target") if as_written else F.col("low") < F.col("_target")
        hit_stop = F.col("close") > F.col("stop")
    reason = F.when(hit_target, "Target").when(hit_stop, "Stoploss")
    df = df.withColumn("_exit", F.when(F.col("_entered"), reason))

    setups = (
        df.where(in_setup)
        .groupBy("ticker", "signal_date")
        .agg(
            F.max("trigger").alias("trigger"),
            F.max("stop").alias("stop"),
            F.max(F.when(F.col("_entered"), F.col("_entry_date"))).alias("entry_date"),
            F.max(F.when(F.col("_entered"), F.col("_entry_price"))).alias("entry_price"),
            F.max("_target").alias("target"),
            F.min_by(F.struct("trade_date", "_exit"), F.when(F.col("_exit").isNotNull(), F.col("trade_date"))).alias("_x"),
            F.max("_last_signal").alias("_last_signal"),
        )
    )
    outcome = (
        F.when(F.col("entry_date").isNull(), "NoEntry")
        .when(F.col("_x._exit").isNotNull(), F.col("_x._exit"))
        .when(F.col("signal_date") < F.col("_last_signal"), "Superseded")
        .otherwise("Open")
    )
    return setups.select(
        "ticker",
        "signal_date",
        "trigger",
        "stop",
        "entry_date",
        "entry_price",
        "target",
        F.when(F.col("_x._exit").isNotNull(), F.col("_x.trade_date")).alias("exit_date"),
        outcome.alias("outcome"),
    )


def long_outcomes(features: DataFrame, reward: float = 2.0) -> DataFrame:
    """Label each upward crossover: trigger its high, stop its EMA20; enter above the trigger at
    ``max(open, trigger)``; exit on ``high > target`` (Target, wins a tie) or ``close < stop``."""
    return _label(features, True, reward)


def short_outcomes(features: DataFrame, reward: float = 2.0, as_written: bool = False) -> DataFrame:
    """Label each downward crossover: trigger its low, stop its EMA20; enter below the trigger at
    ``min(open, trigger)``; exit on ``low < target`` (Target, wins a tie) or ``close > stop``.

    ``as_written=True`` applies the original script's literal comparisons instead
    (enter on ``low > trigger``, take profit on ``low > target``), under which every
    entered short reaches its target on the entry bar.
    """
    return _label(features, False, reward, as_written)


def outcome_summary(longs: DataFrame, shorts: DataFrame) -> DataFrame:
    """Signals, entries, stops, targets, superseded and open setups per ticker and side."""
    both = longs.withColumn("side", F.lit("long")).unionByName(shorts.withColumn("side", F.lit("short")))
    o = F.col("outcome")
    return both.groupBy("ticker", "side").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count("entry_date").alias("entries"),
        F.count_if(o == "Stoploss").alias("stops"),
        F.count_if(o == "Target").alias("targets"),
        F.count_if(o == "Superseded").alias("superseded"),
        F.count_if(o == "Open").alias("open"),
    )


def outcome_report(signals: DataFrame) -> DataFrame:
    """Signals, entries, targets, stops and success rate by ticker, side and year, with every subtotal, in one pass.

    ``signals`` holds labelled signals with their ``side``. A column summed over is NULL. Rates come from the counts of
    their own row; NULL where no trade ended in a target or stop.
    """
    counts = signals.withColumn("year", F.year("signal_date")).cube("ticker", "side", "year").agg(
        F.count(F.lit(1)).alias("signals"), F.count("entry_date").alias("entries"),
        F.count_if(F.col("outcome") == "Target").alias("targets"), F.count_if(F.col("outcome") == "Stoploss").alias("stops"))
    return counts.withColumn("success_rate", F.try_divide("targets", F.col("targets") + F.col("stops")))
