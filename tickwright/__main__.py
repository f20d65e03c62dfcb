"""Command-line entry: run the file jobs on a folder of raw tick files, or a table job on stored tables.

    python -m tickwright line-count RAW_DIR
    python -m tickwright daily-lock-report RAW_DIR OUT [--quarantine DIR]
    python -m tickwright net-flow-report RAW_DIR OUT [--quarantine DIR]
    python -m tickwright ingest RAW_DIR TABLE QUARANTINE
    python -m tickwright table-job NAME TABLES_DIR OUT

Under spark-submit the session comes from the submit settings; ``--master`` sets it for a local run.
"""

from __future__ import annotations

import argparse

from tickwright.plans import cell_store, files, instruments, messages, ticks
from tickwright.session import apply_job_settings, build_session
from tickwright.sources import tick_files

TABLE_JOBS = {
    "daily_early_locks": ticks.daily_early_locks,
    "lock_time": ticks.lock_records,
    "net_flow": ticks.net_flow,
    "net_flow_ranking": ticks.net_flow_ranking,
    "net_flow_top_per_date": ticks.net_flow_top_per_date,
    "interval_net_flow": ticks.interval_net_flow,
    "late_tick_report": ticks.late_tick_report,
    "instrument_census": instruments.instrument_census,
    "cells_upsert": cell_store.cells_upsert,
    "counters_increment": cell_store.counters_increment,
    "daily_quote_cells": cell_store.daily_quote_cells,
    "message_ingest": messages.message_ingest,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickwright")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("line-count")
    p.add_argument("raw_dir")
    for name in ("daily-lock-report", "net-flow-report"):
        p = sub.add_parser(name)
        p.add_argument("raw_dir")
        p.add_argument("out")
        p.add_argument("--quarantine", default=None)
    p = sub.add_parser("ingest")
    p.add_argument("raw_dir")
    p.add_argument("table")
    p.add_argument("quarantine")
    p = sub.add_parser("table-job")
    p.add_argument("name", choices=sorted(TABLE_JOBS))
    p.add_argument("tables_dir")
    p.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session_from_submit()
    if args.command == "line-count":
        for row in tick_files.count_file_lines(spark, args.raw_dir).orderBy("file_name").toLocalIterator():
            print(row.file_name, row.n_lines)
    elif args.command == "daily-lock-report":
        lines = tick_files.read_text_lines(spark, args.raw_dir)
        files.run_daily_lock_report(lines, args.out, args.quarantine)
    elif args.command == "net-flow-report":
        lines = tick_files.read_text_lines(spark, args.raw_dir)
        if args.quarantine:
            tick_files.rejects(lines).write.mode("errorifexists").parquet(args.quarantine)
        ranked = files.flow_report_from_lines(lines, fail_on_bad=args.quarantine is None)
        ranked.select("line").write.mode("errorifexists").text(args.out)
    elif args.command == "ingest":
        files.ingest_tick_lines(tick_files.read_text_lines(spark, args.raw_dir), args.table, args.quarantine)
    else:
        TABLE_JOBS[args.name](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out)


def build_session_from_submit():
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.getOrCreate()
    apply_job_settings(spark)
    return spark


if __name__ == "__main__":
    main()
