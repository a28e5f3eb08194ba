"""Command line: clean months, publish documents, audit landing, run the stream.

    python -m farelight clean    --tables DIR --workspace DIR [--month 2024-01]
    python -m farelight backfill --raw DIR --workspace DIR [--first 2021-01 --last 2025-12]
    python -m farelight publish  --tables DIR --workspace DIR
    python -m farelight audit    --tables DIR [--force]
    python -m farelight stream   --landing DIR --workspace DIR [--batch-size 5] [--every '5 minutes']

On a cluster: ``spark-submit --py-files farelight.zip farelight/cli.py clean ...``.

Each command prints its small result table (month statuses, the audit) and
exits with status 1 when a month failed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from farelight.plans import batch, landing
from farelight.session import build_session
from farelight.streaming.incremental import incremental_clean, start_incremental_clean


def _period(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def _print(table: DataFrame) -> None:
    """Every row of a table that the calendar bounds."""
    print("\t".join(table.columns))
    for row in table.toLocalIterator():
        print("\t".join("" if value is None else str(value) for value in row))


def _report(status: DataFrame) -> int:
    _print(status)
    return 1 if status.where("status = 'failed'").count() else 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farelight")
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="clean one month or every month of a range into the clean table")
    clean.add_argument("--tables", required=True)
    clean.add_argument("--workspace", required=True)
    clean.add_argument("--month", type=_period)
    clean.add_argument("--first", type=_period, default=batch.FIRST_PERIOD)
    clean.add_argument("--last", type=_period, default=batch.LAST_PERIOD)
    back = sub.add_parser("backfill", help="clean monthly raw files raw-data/{dataset}/{YYYY}/{MM}.parquet")
    back.add_argument("--raw", required=True)
    back.add_argument("--workspace", required=True)
    back.add_argument("--dataset", default="fhvhv")
    back.add_argument("--first", type=_period, default=batch.FIRST_PERIOD)
    back.add_argument("--last", type=_period, default=batch.LAST_PERIOD)
    pub = sub.add_parser("publish", help="publish year, month, index and quality documents")
    pub.add_argument("--tables", required=True)
    pub.add_argument("--workspace", required=True)
    audit = sub.add_parser("audit", help="check expected monthly files against the landing listing")
    audit.add_argument("--tables", required=True)
    audit.add_argument("--force", action="store_true")
    stream = sub.add_parser("stream", help="clean newly landed monthly files")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--workspace", required=True)
    stream.add_argument("--batch-size", type=int, default=5)
    stream.add_argument("--min-bytes", type=int, default=0)
    stream.add_argument("--every", help="keep running, one micro-batch per interval (e.g. '5 minutes')")
    args = parser.parse_args(argv)

    spark = build_session(f"farelight-{args.command}")
    if args.command == "clean":
        if args.month:
            run = batch.run_clean_month(spark, args.tables, *args.month, workspace=args.workspace)
            return _report(run.status)
        return _report(batch.clean_all_months(spark, args.tables, args.first, args.last, args.workspace))
    if args.command == "backfill":
        return _report(batch.backfill(spark, args.raw, args.workspace, args.first, args.last, args.dataset))
    if args.command == "publish":
        _print(batch.publish_documents(spark, args.tables, workspace=args.workspace).select("doc_key", "written_at"))
        return 0
    if args.command == "audit":
        _print(landing.landing_audit(spark, args.tables, force=args.force))
        return 0
    if args.every:
        start_incremental_clean(spark, args.landing, args.workspace, args.batch_size, args.min_bytes,
                                every=args.every).awaitTermination()
        return 0
    run = incremental_clean(spark, args.landing, args.workspace, args.batch_size, args.min_bytes)
    _print(run.batches.orderBy("batch_id", "file"))
    return 1 if run.batches.where("status != 'success'").count() else 0


if __name__ == "__main__":
    sys.exit(main())
