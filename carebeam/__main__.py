"""Command-line runner for the stored jobs.

    spark-submit --py-files carebeam.zip -m carebeam revenue-refresh --landed /data/landed --out /data/marts
    python -m carebeam quality-scan --landed /data/landed --out /data/quality

Each command reads the landed tables under --landed and writes new
versions (or appended rows) under --out, then prints what it wrote.
"""

from __future__ import annotations

import argparse
import json


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carebeam")
    parser.add_argument("command", choices=[
        "revenue-refresh", "refresh-marts", "quality-scan", "retention", "cutover", "cdc-batch", "sla-refresh",
        "hard-delete", "reconcile-claims"])
    parser.add_argument("--landed", required=True, help="folder of landed <table>.parquet datasets")
    parser.add_argument("--out", required=True, help="output root for new versions and appended tables")
    parser.add_argument("--as-of", default=None, help="ISO instant used as 'now' (defaults per job)")
    parser.add_argument("--dry-run", action="store_true", help="retention: count only")
    parser.add_argument("--batch-limit", type=int, default=100_000, help="cutover: rows per backfill batch")
    parser.add_argument("--run-id", default=None, help="cdc-batch, sla-refresh: repeat a failed run under its own id")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    from carebeam.session import build_session
    spark = build_session(app=f"carebeam-{args.command}", master=args.master)
    extra = {"as_of": args.as_of} if args.as_of else {}
    result: object
    if args.command == "revenue-refresh":
        from carebeam.plans.revenue import run_revenue_refresh
        result = run_revenue_refresh(spark, args.landed, args.out, **extra)
    elif args.command == "refresh-marts":
        from carebeam.plans.revenue import refresh_marts
        result = [r.asDict() for r in refresh_marts(spark, args.landed, args.out).collect()]
    elif args.command == "quality-scan":
        from carebeam.operators.quality import run_quality_scan
        run_quality_scan(spark, args.landed, args.out)
        result = {"written": args.out}
    elif args.command == "retention":
        from carebeam.operators.lifecycle import enforce_retention
        from carebeam.plans.retention import policy_tables
        report = enforce_retention(policy_tables(spark, args.landed), dry_run=args.dry_run, out_root=args.out, **extra)
        result = [r.asDict() for r in report.collect()]
    elif args.command == "cutover":
        from carebeam.operators.lifecycle import partition_cutover
        from carebeam.sources.tables import read_table
        report, copied = partition_cutover(spark, read_table(spark, args.landed, "inbound_events"),
                                           f"{args.out}/inbound_events_part", batch_limit=args.batch_limit)
        result = {"report": report.first().asDict(), "copied_per_batch": copied}
    elif args.command == "cdc-batch":
        from carebeam.plans.apply import run_change_feed_batch
        result = run_change_feed_batch(spark, args.landed, args.out, args.run_id)
    elif args.command == "sla-refresh":
        from carebeam.operators.workitems import run_sla_breach_refresh
        result = {"expired": run_sla_breach_refresh(spark, args.landed, args.out, run_id=args.run_id, **extra)}
    elif args.command == "hard-delete":
        from carebeam.plans.apply import run_hard_delete
        result = run_hard_delete(spark, args.landed, args.out)
    else:
        from carebeam.plans.apply import run_reconcile_claims
        result = run_reconcile_claims(spark, args.landed, args.out)
    print(json.dumps(result, default=str, indent=2))


if __name__ == "__main__":
    main()
