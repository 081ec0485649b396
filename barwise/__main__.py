"""Run one named job over a folder of market tables and write its result as Parquet.

Usage: ``python -m barwise JOB TABLE_FOLDER OUTPUT_PATH`` (``python -m barwise --list`` names the jobs).
On a cluster, submit the same module with ``spark-submit`` and set ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
import sys

from barwise.plans import backtest, history, intraday, loading, rebalancing, screening, trading

_MODULES = [history, intraday, loading, screening, trading, rebalancing, backtest]


def jobs() -> dict:
    """Every job that takes (spark, table folder), by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "folder"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if argv[:1] == ["--list"]:
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if len(argv) != 3 or argv[0] not in available:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from barwise.session import RECOMMENDED_CONF

    spark = SparkSession.getActiveSession()
    owned = spark is None
    if owned:
        builder = SparkSession.builder.appName(f"barwise-{argv[0]}")
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    try:
        available[argv[0]](spark, argv[1]).write.mode("overwrite").parquet(argv[2])
    finally:
        if owned:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
