"""Command-line jobs, for ``spark-submit`` or ``python -m feedmatch``.

``generate``  builds a counterparty feed from a clean feed with labelled faults, and writes
              both feeds as headered CSV and the run manifest as JSON.
``reconcile`` reconciles two headered CSV feeds, writes the pairs and quarantine tables as
              Parquet, and prints stored rows per outcome; with ``--manifest`` it also audits
              them and exits with status 1 on any mismatch.
``publish``   does the same into existing catalog tables, replacing them only when the audit
              against ``--manifest`` passes.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedmatch.operators.faults import FaultPlan
from feedmatch.plans.reconcile import audited_publish, generate_feeds, reconcile, staged_audit
from feedmatch.session import configure
from feedmatch.sources.feeds import csv_feed_scan
from feedmatch.sources.manifest import read_manifests
from feedmatch.spec import CARD_TRANSACTIONS, UTC, RunSpec


def _run(args: argparse.Namespace) -> RunSpec:
    as_of = datetime.fromisoformat(args.as_of).replace(tzinfo=UTC) if args.as_of else None
    return RunSpec(as_of=as_of) if as_of else RunSpec()


def _expected(spark: SparkSession, path: str):
    return read_manifests(spark, path).select(F.explode("expected").alias("label", "expected"))


def _print(rows) -> None:
    for r in rows:
        print("\t".join("" if v is None else str(v) for v in r))


def main(argv: list[str] | None = None) -> int:
    """Parses the command line, runs one job and returns the process exit status."""
    parser = argparse.ArgumentParser(prog="feedmatch")
    jobs = parser.add_subparsers(dest="job", required=True)
    gen = jobs.add_parser("generate")
    gen.add_argument("--source", required=True, help="headered CSV folder of the clean feed")
    gen.add_argument("--target", required=True, help="folder for feed_a, feed_b and manifest")
    gen.add_argument("--seed", type=int, required=True)
    gen.add_argument("--spread", action="store_true", help="draw fault weights from the seed")
    for name in ("reconcile", "publish"):
        job = jobs.add_parser(name)
        job.add_argument("--feed-a", required=True)
        job.add_argument("--feed-b", required=True)
        job.add_argument("--manifest", required=name == "publish")
        job.add_argument("--as-of", help="latest valid transaction time, UTC (default: now)")
        if name == "reconcile":
            job.add_argument("--target", required=True, help="folder for the two result tables")
        else:
            job.add_argument("--pairs-table", required=True)
            job.add_argument("--quarantine-table", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"feedmatch-{args.job}").getOrCreate())
    spec = CARD_TRANSACTIONS
    if args.job == "generate":
        plan = FaultPlan.spread(args.seed) if args.spread else FaultPlan(seed=args.seed)
        generate_feeds(csv_feed_scan(spark, args.source, spec.columns), args.target, plan)
        return 0
    run = _run(args)
    feed_a = csv_feed_scan(spark, args.feed_a, spec.columns)
    feed_b = csv_feed_scan(spark, args.feed_b, spec.columns)
    if args.job == "publish":
        audit = audited_publish(spark, feed_a, feed_b, _expected(spark, args.manifest), args.pairs_table,
                                args.quarantine_table, spec, run)
        rows = audit.orderBy("label").collect()
        _print(rows)
        return 1 if any(r["mismatch"] for r in rows) else 0
    stored = reconcile(feed_a, feed_b, args.target, spec, run)
    print(f"run_id\t{run.run_id}")
    if not args.manifest:
        _print(stored.label_counts(spark).orderBy("label").collect())
        return 0
    rows = staged_audit(spark, stored, _expected(spark, args.manifest)).orderBy("label").collect()
    _print(rows)
    return 1 if any(r["mismatch"] for r in rows) else 0


if __name__ == "__main__":
    sys.exit(main())
