"""Run one job from the command line and write (or show) its result.

    python -m strata outlet.outlet_scorecard --data /data/raw --out /data/reports/scorecard
    python -m strata retail.retail_top_customers --data /data/raw --show 5

The job is named ``<plans module>.<function>``; the function takes (session, data folder).
The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings
given to ``spark-submit`` apply; the recommended adaptive-execution settings are
added only where the cluster has not set them.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from strata.session import RECOMMENDED_CONF


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module or not function:
        raise SystemExit(f"job must look like <module>.<function>, got {name!r}")
    return getattr(importlib.import_module(f"strata.plans.{module}"), function)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run one strata job.")
    parser.add_argument("job", help="<module>.<function>, e.g. outlet.outlet_scorecard")
    parser.add_argument("--data", required=True, help="folder holding the raw tables")
    parser.add_argument("--out", help="where to write the result; omit to print rows")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is omitted")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    session = spark or SparkSession.builder.appName(f"strata {args.job}").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if session.conf.get(key, None) is None:
            session.conf.set(key, value)
    result = job(session, args.data)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
