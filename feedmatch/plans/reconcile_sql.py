"""DuckDB SQL stating what the storage, reconciliation and publishing jobs return."""

from __future__ import annotations


FEED_COLUMNS = ("id", "date", "client_id", "card_id", "amount", "merchant_id")


def csv_text(table: str) -> str:
    """The six feed columns as a headered CSV round trip gives them back: empty text as null."""
    return "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in FEED_COLUMNS) + f" FROM {table}"


CSV_FEED_SCAN_SQL = csv_text("feed_a")

CSV_FEED_SINK_SQL = csv_text("feed_b")

PARQUET_RESULT_SINK_SQL = "SELECT * FROM reconciled"

PARQUET_RESULT_SCAN_SQL = "SELECT * FROM quarantine"

RUN_MANIFEST_SQL = "SELECT run_id, seed, weights, rows, errors, expected FROM run_manifests"
