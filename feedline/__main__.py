"""Command line: run a feedline job on a Spark session.

    python -m feedline list
    python -m feedline run <job> <tables_dir> [--output DIR] [--state DIR] [--rows N]
    python -m feedline land <feed> <landing_root> --output DIR
    python -m feedline medallion <landing_root> <catalog> <schema> [--location DIR]
    python -m feedline refresh-orders <tables_dir> --output DIR
    python -m feedline copy <source_root> <sink_root>
    python -m feedline verify <source_root> <sink_root>

``run`` takes a folder of landed tables (``feed_files.parquet``, ``order_rows.parquet``,
...).  With ``--output`` the result is written as Parquet (to a folder that does not
exist yet), otherwise shown.  ``--state`` names the folder in which an incremental job keeps
its tables and its progress, so that the next run goes on from there.  ``copy_verdict`` ends with exit status 1
when any folder fails, and ``verify_landing`` when an announced file is missing or differs.
``refresh-orders`` replaces the orders tables under ``--output`` with those of the landing folders that arrived complete,
and ends with exit status 1 when it held a folder back.  ``copy`` makes every file of one store exist in another, going on where an interrupted copy stopped; ``verify`` lists
both and ends with exit status 1 when a source file is missing or has another size, or when the source is empty.  Run it with ``python -m feedline`` (``SPARK_MASTER`` picks the master) or submit
it with ``spark-submit``; the session's ``spark.checkpoint.dir`` must name a shared
folder.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from feedline.plans import audit, incremental, insight, mart, nightly, retail, storage, synthetic

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (
            retail,
            [
                "orders_silver", "customers_silver", "payments_silver", "revenue_by_customer",
                "top_customers_by_revenue", "revenue_by_country", "revenue_by_month", "revenue_by_product",
                "order_status_summary", "customer_order_summary", "payments_by_method_day", "order_payment_balance",
                "hot_customer_share", "unpaid_orders", "orphan_payments", "orders_unknown_customer",
                "referential_integrity_report", "silver_quality_report", "orders_quality_gate", "export_revenue_csv",
                "revenue_restatements",
            ],
        ),
        (
            storage,
            [
                "verify_copy", "missing_in_sink", "sink_only_files", "copy_hash_verify", "recopy_plan",
                "folder_copy_summary", "copy_verdict", "basename_collisions", "approx_file_size_quantiles",
            ],
        ),
        (
            audit,
            [
                "replayed_records", "ragged_records", "exact_duplicate_records", "late_orders", "file_record_counts",
                "layer_row_counts", "conflicting_versions", "cast_failure_report", "orders_quarantine", "customers_quarantine", "payments_quarantine",
                "file_header_report", "header_variants", "column_profile", "approx_distinct_customers_by_month",
                "approx_order_value_quantiles", "approx_top_products", "approx_column_profile",
            ],
        ),
        (incremental, ["orders_silver_upsert", "customers_upsert", "payments_upsert", "customers_history"]),
        (nightly, ["verify_landing", "withdraw_damaged_files", "daily_incremental_refresh", "customers_history_incremental"]),
        (mart, ["sales_mart_refresh", "retail_reports_refresh", "publish_silver_release", "contract_change_impact", "verified_orders_refresh"]),
        (synthetic, ["generate_customers", "generate_orders", "generate_payments", "inject_drift", "drift_absorption_check"]),
        (
            insight,
            [
                "customer_identity_clusters", "feed_volume_anomalies", "value_format_drift",
                "header_mapping_suggestions", "contract_driven_conform", "feed_contract_proposal",
            ],
        ),
    ]
    for name in names
}


def session():
    """The Spark session to run jobs on (``SPARK_MASTER`` picks the master)."""
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName("feedline")
    if "SPARK_MASTER" in os.environ:
        builder = builder.master(os.environ["SPARK_MASTER"])
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the chosen command and return its exit status."""
    parser = argparse.ArgumentParser(prog="feedline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--output")
    run.add_argument("--state")
    run.add_argument("--rows", type=int, default=20)
    land = sub.add_parser("land")
    land.add_argument("feed")
    land.add_argument("root")
    land.add_argument("--output", required=True)
    medallion = sub.add_parser("medallion")
    medallion.add_argument("root")
    medallion.add_argument("catalog")
    medallion.add_argument("schema")
    medallion.add_argument("--location")
    refresh = sub.add_parser("refresh-orders")
    refresh.add_argument("tables_dir")
    refresh.add_argument("--output", required=True)
    refresh.add_argument("--rows", type=int, default=20)
    for command in ("copy", "verify"):
        stores = sub.add_parser(command)
        stores.add_argument("source")
        stores.add_argument("sink")
        stores.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command == "list":
        width = max(len(name) for name in JOBS)
        for name in sorted(JOBS):
            purpose = " ".join((JOBS[name].__doc__ or "").split("\n\n")[0].split())
            print(f"{name:<{width}}  {purpose}")
        return 0

    spark = session()
    from feedline.operators.reconcile import CopyVerificationFailed, require_all_passed
    from feedline.plans import copying, landing

    if args.command == "land":
        landing.store_bronze(spark, args.root, args.feed, args.output)
        return 0
    if args.command == "medallion":
        landing.orders_medallion(spark, args.root, args.catalog, args.schema, args.location).show()
        return 0

    if args.command == "refresh-orders":
        held = mart.refresh_complete_folders(spark, args.tables_dir, args.output).read("held_files")
        if held.isEmpty():
            return 0
        held.orderBy("path").show(args.rows, truncate=False)
        print(f"{held.select('folder').distinct().count()} folder(s) held back", file=sys.stderr)
        return 1
    if args.command == "copy":
        copying.resume_copy(spark, args.source, args.sink).where("moved_bytes > 0").show(args.rows, truncate=False)
        return 0
    if args.command == "verify":
        check = copying.verify_stores(spark, args.source, args.sink)
        print(f"source files: {check.source_files}, sink files: {check.sink_files}")
        try:
            check.require_passed()
        except CopyVerificationFailed as failure:
            check.failing.show(args.rows, truncate=False)
            print(failure, file=sys.stderr)
            return 1
        return 0

    if args.state and "state" not in inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} keeps no state")
    result = JOBS[args.job](spark, args.tables_dir, **({"state": args.state} if args.state else {}))
    checks = {
        "copy_verdict": (require_all_passed, "NOT passed"),
        "verify_landing": (nightly.require_landed, nightly.FAILED),
    }
    if args.job in checks:
        require, failed = checks[args.job]
        try:
            require(result)
        except (CopyVerificationFailed, nightly.LandingFailed) as failure:
            result.where(failed).show(args.rows, truncate=False)
            print(failure, file=sys.stderr)
            return 1
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
