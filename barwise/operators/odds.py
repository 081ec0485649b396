"""How likely a crossover signal is to reach its target before its stop, learned from earlier signals."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import to_date

# A small penalty keeps the weights finite where few signals have ended.
PENALTY = 0.001


def signal_features() -> dict[str, Column]:
    """What the model sees of a signal: all known when its bar closes, and alike for cheap and dear shares.

    The distance from trigger to stop counts in average ranges: a near target may be reached within the entry bar, a far
    one takes many. Momentum is mirrored for shorts.
    """
    average_range = F.greatest("atr14", F.lit(1e-9))
    risk = F.least(F.abs(F.col("trigger") - F.col("stop")) / average_range, F.lit(5.0))
    sign = F.when(F.col("side") == "long", 1.0).otherwise(-1.0)
    return {
        "risk": risk,
        "log_risk": F.log(F.greatest(risk, F.lit(0.02))),
        "is_long": sign,
        "momentum": sign * (F.col("rsi14") - 50) / 10,
        "trend": F.greatest(F.lit(-5.0), F.least(F.lit(5.0), sign * (F.col("ema20") - F.col("sma50")) / average_range)),
        "volatility": F.least(F.try_divide("atr14", F.abs("close")), F.lit(1.0)),
    }


def success_odds(signals: DataFrame, cut: dt.date | str) -> DataFrame:
    """``ticker, side, signal_date, succeeded, odds`` of every signal from ``cut`` on.

    ``signals`` holds labelled crossovers of both sides with the feature-table values of their bars. The model is a
    logistic regression over the signals that ended in a target or a stop before ``cut``, so no later bar moves the odds
    of a signal. ``succeeded`` is null unless the trade ended so. While only one kind of end, or none, is known, every
    signal gets the share of successes with one success and one failure added.
    """
    day = F.lit(to_date(cut))
    succeeded = F.when(F.col("outcome") == "Target", True).when(F.col("outcome") == "Stoploss", False)
    features = signal_features()
    rows = signals.select("ticker", "side", "signal_date", "exit_date", succeeded.alias("succeeded"),
                          *(F.coalesce(value, F.lit(0.0)).alias(name) for name, value in features.items()))
    known = rows.where(F.col("succeeded").isNotNull() & (F.col("exit_date") < day)).withColumn("label", F.col("succeeded").cast("double"))
    wanted = rows.where(F.col("signal_date") >= day)
    ends = {r.succeeded: r["count"] for r in known.groupBy("succeeded").count().collect()}
    columns = ["ticker", "side", "signal_date", "succeeded"]
    if len(ends) < 2:
        return wanted.select(*columns, F.lit((ends.get(True, 0) + 1) / (sum(ends.values()) + 2)).alias("odds"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(assembler.transform(known))
    model = LogisticRegression(regParam=PENALTY).fit(scaler.transform(assembler.transform(known)))
    scored = model.transform(scaler.transform(assembler.transform(wanted)))
    return scored.select(*columns, vector_to_array("probability")[1].alias("odds"))
