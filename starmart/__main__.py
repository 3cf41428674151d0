"""Command line: run the load, print the KPIs, or report what a sequence of runs did.

    python -m starmart load --source DIR --warehouse DIR [--max-batch N]
    python -m starmart kpis --warehouse DIR
    python -m starmart history --source DIR

`--warehouse` must be a folder every executor can reach. The Spark master and
settings come from the environment (`spark-submit`), or default to local mode;
the Spark web UI is left off.
"""

from __future__ import annotations

import argparse
import json

from starmart.operators import kpis
from starmart.plans.incremental import IncrementalHistory
from starmart.plans.pipeline import read_star, run_load
from starmart.plans.star import RawSources
from starmart.plans.warehouse import TableStore
from starmart.session import RECOMMENDED_CONF


def _session():
    from pyspark.sql import SparkSession

    b = SparkSession.builder.appName("starmart").config("spark.ui.enabled", "false")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="starmart")
    sub = p.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="run the load once (full first, then incremental)")
    load.add_argument("--source", required=True, help="folder of raw_*.parquet (or .csv) tables")
    load.add_argument("--warehouse", required=True, help="folder of the star tables and their state")
    load.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    load.add_argument("--max-batch", type=int, default=None, help="read the sources as of this extract")
    k = sub.add_parser("kpis", help="print the four KPIs of the published star")
    k.add_argument("--warehouse", required=True)
    h = sub.add_parser("history", help="mark and audit of the runs over every extract, in one plan")
    h.add_argument("--source", required=True)
    args = p.parse_args(argv)

    spark = _session()
    if args.command == "load":
        raw = RawSources(spark, args.source, fmt=args.format, max_batch=args.max_batch)
        result = run_load(raw, TableStore(spark, args.warehouse))
        print(json.dumps({"run_id": result.run_id, "mark": result.mark, "counts": result.counts}))
    elif args.command == "kpis":
        star = read_star(TableStore(spark, args.warehouse))
        kpis.run_kpi_suite(spark, kpis.standard_kpis(star)).show(truncate=False)
    else:
        history = IncrementalHistory.of(spark, args.source)
        history.watermark_history().orderBy("run").show(100, truncate=False)
        history.audit_log().orderBy("run", "source_table").show(1000, truncate=False)


if __name__ == "__main__":
    main()
