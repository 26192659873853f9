"""End-to-end jobs: reconcile and store, generate feeds, audit and publish, check row by row.

Each job validates and pairs the two feeds once, persists the labelled rows for the two
result tables, writes them under a fresh folder of the shared checkpoint root, and
counts outcomes from what was stored. Publishing replaces catalog tables only after the
staged counts pass the audit, so a failed run leaves the published tables as they were,
and a rerun writes a fresh staging folder and reaches the same published state.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.functions.draws import uniform_draw
from feedmatch.operators import audit as A
from feedmatch.operators import faults as X
from feedmatch.operators import match as M
from feedmatch.operators.validate import raw_feed
from feedmatch.session import configure, work_dir
from feedmatch.sources.feeds import csv_feed_scan, csv_feed_sink
from feedmatch.sources.manifest import build_manifest, read_manifests, write_manifests
from feedmatch.sources.published import replace_tables, require_tables, result_table_layout
from feedmatch.sources.results import (PAIR_LAYOUT, QUARANTINE_LAYOUT, pair_layout, parquet_result_scan,
                                       parquet_result_sink, quarantine_layout)
from feedmatch.sources.tables import (FEED_A, FEED_B, LOAD_MANIFESTS, LOAD_PAIRS, LOAD_QUARANTINE, QUARANTINE,
                                      RECONCILED, RUN_MANIFESTS, read_table)
from feedmatch.spec import CARD_TRANSACTIONS, FIXED_RUN, TIMESTAMP, FeedSpec, RunSpec


@dataclass(frozen=True)
class StoredResults:
    """Where one reconciliation wrote its two result tables, and the spec they follow."""

    pairs: str
    quarantine: str
    spec: FeedSpec = CARD_TRANSACTIONS

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return (parquet_result_scan(spark, self.pairs, pair_layout(self.spec)),
                parquet_result_scan(spark, self.quarantine, quarantine_layout(self.spec)))

    def label_counts(self, spark: SparkSession) -> DataFrame:
        """Stored rows per status or reason, counted from the files."""
        pairs, quarantine = self.read(spark)
        return A.outcome_counts(pairs, quarantine, by=())


def reconcile(raw_a: DataFrame, raw_b: DataFrame, target: str, spec: FeedSpec = CARD_TRANSACTIONS,
              run: RunSpec = FIXED_RUN) -> StoredResults:
    """Validates, pairs and classifies two raw feeds and writes both result tables under ``target``.

    The pairs table is partitioned by month of side A's time and clustered by status;
    the quarantine table is clustered by reason. Earlier content is replaced.
    """
    out = M.feed_outcomes(raw_a, raw_b, spec, run.as_of)
    clock = next((f.name for f in spec.fields if f.kind == TIMESTAMP), None)
    # Both tables are narrow reads of the outcomes, which are stored once for them.
    labelled = os.path.join(target, "outcomes")
    out.write.mode("overwrite").parquet(labelled)
    out = out.sparkSession.read.parquet(labelled)
    stored = StoredResults(os.path.join(target, "reconciled"), os.path.join(target, "quarantine"), spec)
    parquet_result_sink(M.reconciled_pairs(out, spec, run), stored.pairs,
                        partition_month_of=f"{clock}_{spec.sides[0]}" if clock else None, cluster_by=("status",))
    parquet_result_sink(M.quarantine_rows(out, spec, run), stored.quarantine, cluster_by=("reason",))
    return stored


def stored_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Feed A and feed B as text."""
    configure(spark)
    a = raw_feed(read_table(spark, folder, FEED_A), CARD_TRANSACTIONS)
    b = raw_feed(read_table(spark, folder, FEED_B), CARD_TRANSACTIONS)
    return a, b


def reconcile_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciles feed A against feed B, stores both result tables, and counts stored rows per label."""
    raw_a, raw_b = stored_feeds(spark, folder)
    stored = reconcile(raw_a, raw_b, work_dir(spark, "reconcile"))
    return stored.label_counts(spark)


def staged_audit(spark: SparkSession, stored: StoredResults, expected: DataFrame) -> DataFrame:
    """Found against expected per label for one staged run; ``expected`` has ``label, expected``."""
    return A.label_audit(stored.label_counts(spark), expected)


def publish_if_clean(spark: SparkSession, stored: StoredResults, audit: DataFrame, pairs_table: str,
                     quarantine_table: str) -> bool:
    """Replaces both published tables with the staged rows when no audit row mismatches."""
    if audit.where(F.col("mismatch")).limit(1).count() > 0:
        return False
    pairs, quarantine = stored.read(spark)
    replace_tables({pairs_table: pairs, quarantine_table: quarantine})
    return True


def audited_publish(spark: SparkSession, raw_a: DataFrame, raw_b: DataFrame, expected: DataFrame,
                    pairs_table: str, quarantine_table: str, spec: FeedSpec = CARD_TRANSACTIONS,
                    run: RunSpec = FIXED_RUN) -> DataFrame:
    """Reconciles into a staging folder, audits the staged counts and publishes only on a pass.

    Fails before any work when a target table is missing. Returns the audit rows.
    """
    require_tables(spark, pairs_table, quarantine_table)
    stored = reconcile(raw_a, raw_b, work_dir(spark, "stage"), spec, run)
    audit = staged_audit(spark, stored, expected)
    publish_if_clean(spark, stored, audit, pairs_table, quarantine_table)
    return audit


def first_manifest_expected(manifests: DataFrame) -> DataFrame:
    """The ``expected`` map of the manifest with the smallest run id, as ``label, expected`` rows."""
    first = manifests.agg(F.min("run_id").alias("run_id"))
    chosen = manifests.join(first, "run_id", "left_semi")
    if chosen.limit(1).count() == 0:
        raise ValueError("no run manifest to audit against")
    return chosen.select(F.explode("expected").alias("label", "expected"))


def audited_publish_stored(spark: SparkSession, folder: str, pairs_table: str, quarantine_table: str) -> DataFrame:
    """Audited publication of the stored feeds against the first stored manifest."""
    require_tables(spark, pairs_table, quarantine_table)
    raw_a, raw_b = stored_feeds(spark, folder)
    expected = first_manifest_expected(read_table(spark, folder, RUN_MANIFESTS))
    return audited_publish(spark, raw_a, raw_b, expected, pairs_table, quarantine_table)


def load_results(spark: SparkSession, stored: StoredResults, pairs_table: str, quarantine_table: str) -> DataFrame:
    """Replaces both existing tables with a run's result files; rows each table holds afterwards."""
    require_tables(spark, pairs_table, quarantine_table)
    pairs, quarantine = stored.read(spark)
    loaded = replace_tables({pairs_table: pairs, quarantine_table: quarantine})
    rows = [("reconciled", loaded[pairs_table]), ("quarantine", loaded[quarantine_table])]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def load_stored_results(spark: SparkSession, folder: str, pairs_table: str, quarantine_table: str) -> DataFrame:
    """Reconciles the stored feeds into result files, then loads them into the two tables."""
    require_tables(spark, pairs_table, quarantine_table)
    raw_a, raw_b = stored_feeds(spark, folder)
    stored = reconcile(raw_a, raw_b, work_dir(spark, "results"))
    return load_results(spark, stored, pairs_table, quarantine_table)


def restore_last_good_load(pairs: DataFrame, quarantine: DataFrame, manifests: DataFrame, pairs_table: str,
                           quarantine_table: str) -> DataFrame:
    """Puts the latest stored load that passes its audit back into both published tables.

    Returns the published rows per label: ``run_id, label, rows``. Without a passing load the
    tables stay as they were and there are no rows.
    """
    spark = pairs.sparkSession
    require_tables(spark, pairs_table, quarantine_table)
    best = A.load_verdicts(pairs, quarantine, manifests).where("passed").agg(F.max("run_id")).first()[0]
    if best is not None:
        of_load = F.col("run_id") == F.lit(best)
        replace_tables({pairs_table: pairs.where(of_load), quarantine_table: quarantine.where(of_load)})
    published = A.outcome_counts(spark.table(pairs_table), spark.table(quarantine_table))
    return published if best is not None else published.limit(0)


def restore_stored_load(spark: SparkSession, folder: str, pairs_table: str, quarantine_table: str) -> DataFrame:
    """Restores from the stored history of loads."""
    configure(spark)
    history = [read_table(spark, folder, name) for name in (LOAD_PAIRS, LOAD_QUARANTINE, LOAD_MANIFESTS)]
    return restore_last_good_load(*history, pairs_table, quarantine_table)


def fill_result_tables(spark: SparkSession, folder: str, pairs_table: str = "all_reconciled",
                       quarantine_table: str = "all_quarantine") -> DataFrame:
    """Creates both typed result tables where absent and fills them with all stored results.

    Returns the rows that the tables hold per month of side A's time and label.
    """
    configure(spark)
    root = work_dir(spark, "result-tables")
    result_table_layout(spark, pairs_table, PAIR_LAYOUT, os.path.join(root, "reconciled"), month_of="date_a")
    result_table_layout(spark, quarantine_table, QUARANTINE_LAYOUT, os.path.join(root, "quarantine"))
    replace_tables({pairs_table: read_table(spark, folder, RECONCILED), quarantine_table: read_table(spark, folder, QUARANTINE)})
    held = [spark.table(pairs_table).select(F.lit("reconciled").alias("table_name"),
                                            F.date_trunc("month", "date_a").alias("month"), F.col("status").alias("label")),
            spark.table(quarantine_table).select(F.lit("quarantine").alias("table_name"),
                                                 F.lit(None).cast("timestamp").alias("month"), F.col("reason").alias("label"))]
    return held[0].unionByName(held[1]).groupBy("table_name", "month", "label").agg(F.count(F.lit(1)).alias("rows"))


@dataclass(frozen=True)
class GeneratedFeeds:
    """Where a generated pair of feeds and its manifest were written."""

    feed_a: str
    feed_b: str
    manifest: str


def generate_feeds(raw_a: DataFrame, target: str, plan: X.FaultPlan = X.FaultPlan(),
                   run_id: str = FIXED_RUN.run_id) -> tuple[DataFrame, GeneratedFeeds]:
    """Writes feed A, feed B (A with injected faults) and the run manifest under ``target``.

    Returns feed B and the paths. Draws hash the seed and key text, so the same seed gives
    the same files on any partitioning and after any retry.
    """
    spec = plan.spec
    paths = GeneratedFeeds(*(os.path.join(target, n) for n in ("feed_a", "feed_b", "manifest")))
    labelled = X.assign_faults(X.row_draws(raw_a, plan, spec.key.name), plan)
    feed_b = X.corrupted_feed(labelled, plan)
    csv_feed_sink(raw_a, paths.feed_a, spec.columns)
    csv_feed_sink(feed_b, paths.feed_b, spec.columns)
    counts = X.fault_counts(labelled)
    manifest = build_manifest(run_id, plan.seed, plan.weights, counts, X.expected_outcomes(counts, plan))
    write_manifests(manifest, paths.manifest)
    return feed_b, paths


def generate_stored_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Builds feed B from the stored feed A with seed 7 and writes both feeds and the manifest."""
    raw_a, _ = stored_feeds(spark, folder)
    feed_b, _ = generate_feeds(raw_a, work_dir(spark, "generate"))
    return feed_b


def end_to_end(spark: SparkSession, raw_a: DataFrame, pairs_table: str, quarantine_table: str,
               plan: X.FaultPlan = X.FaultPlan(), run: RunSpec = FIXED_RUN) -> DataFrame:
    """Generate, reconcile, audit against the generated manifest, and publish on a pass.

    The feeds are read back from the written CSV files, as a downstream run would see them.
    """
    require_tables(spark, pairs_table, quarantine_table)
    spec = plan.spec
    _, paths = generate_feeds(raw_a, work_dir(spark, "feeds"), plan, run.run_id)
    feed_a = csv_feed_scan(spark, paths.feed_a, spec.columns)
    feed_b = csv_feed_scan(spark, paths.feed_b, spec.columns)
    expected = read_manifests(spark, paths.manifest).select(F.explode("expected").alias("label", "expected"))
    return audited_publish(spark, feed_a, feed_b, expected, pairs_table, quarantine_table, spec, run)


def end_to_end_run(spark: SparkSession, folder: str, pairs_table: str, quarantine_table: str) -> DataFrame:
    """The whole chain over the stored feed A."""
    raw_a, _ = stored_feeds(spark, folder)
    return end_to_end(spark, raw_a, pairs_table, quarantine_table)


def closed_loop(raw_a: DataFrame, target: str, plan: X.FaultPlan = X.FaultPlan(),
                run: RunSpec = FIXED_RUN) -> DataFrame:
    """Every feed A row whose outcome differs from the one its injected fault promises.

    Feed A with its faults, and feed B built from it, are written once under ``target``
    and reconciled from there: the files cut the lineage, so validation is planned over
    plain columns instead of the whole injection expression. Each A row carries its
    fault through validation and pairing, so the check needs no join back: the outcome
    row an A row takes part in already holds its fault.
    """
    spark = raw_a.sparkSession
    spec = plan.spec
    a = spec.sides[0]
    labelled = X.assign_faults(X.row_draws(raw_a, plan, spec.key.name), plan).select(*spec.columns, "fault")
    labelled.write.mode("overwrite").parquet(os.path.join(target, "feed_a"))
    feed_a = spark.read.parquet(os.path.join(target, "feed_a"))
    X.corrupted_feed(feed_a.withColumns(
        {n: uniform_draw(F.col(spec.key.name), plan.seed, n) for n in ("m", "s")}), plan) \
        .write.mode("overwrite").parquet(os.path.join(target, "feed_b"))
    feed_b = spark.read.parquet(os.path.join(target, "feed_b"))
    out = M.feed_outcomes(feed_a, feed_b, spec, run.as_of)
    fault = F.col(f"fault_{a}")
    rows = out.where(fault.isNotNull()).select(F.col(f"raw_{spec.key.name}_{a}").alias("id_text"),
                                               fault.alias("fault"), F.col("outcome").alias("actual"))
    rows = rows.withColumn("expected", X.expected_label(plan))
    return rows.where(~F.col("expected").eqNullSafe(F.col("actual"))).select("id_text", "fault", "expected", "actual")


def closed_loop_row_check(spark: SparkSession, folder: str) -> DataFrame:
    """The per-row closed-loop check over the stored feed A with seed 7."""
    raw_a, _ = stored_feeds(spark, folder)
    return closed_loop(raw_a, work_dir(spark, "closed-loop"))


def daily_incremental_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome counts each daily run publishes over the stored feeds' landing history."""
    from feedmatch.streaming.daily import daily_changes
    configure(spark)
    cols = [*CARD_TRANSACTIONS.columns, "received_at"]
    return daily_changes(read_table(spark, folder, FEED_A).select(*cols),
                         read_table(spark, folder, FEED_B).select(*cols), CARD_TRANSACTIONS, FIXED_RUN)
