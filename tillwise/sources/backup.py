"""Self-contained backups of the complete ledger and the price list."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.invoices import get_latest_invoice_ts
from tillwise.schemas import INITIAL_PRICES_SCHEMA, LEDGER_SCHEMA, conform_to_schema
from tillwise.sources.exports import read_csv, write_csv, write_parquet
from tillwise.sources.journal import Journal

_BACKUP_SCHEMAS = {"ledger": LEDGER_SCHEMA, "prices": INITIAL_PRICES_SCHEMA}


@dataclass(frozen=True)
class Backup:
    """State restored from a backup. ``clock`` is the latest invoice timestamp, or None for an empty ledger."""

    ledger: DataFrame
    prices: DataFrame
    clock: datetime | None


def save_backup(
    ledger_df: DataFrame, prices_df: DataFrame, backup_dir: str, as_csv: bool = False
) -> None:
    """Back up the ledger and price list atomically. The previous backup stays valid until both are written."""
    with Journal(ledger_df.sparkSession, backup_dir).new_entry() as entry_dir:
        for df, (name, schema) in zip((ledger_df, prices_df), _BACKUP_SCHEMAS.items()):
            if as_csv:
                write_csv(conform_to_schema(df, schema), f"{entry_dir}/{name}.csv")
            else:
                write_parquet(conform_to_schema(df, schema), f"{entry_dir}/{name}")


def restore_backup(spark: SparkSession, backup_dir: str) -> Backup:
    """Restore the latest complete backup in ``backup_dir``, or return empty tables if there is none."""
    journal = Journal(spark, backup_dir)
    entry_dir = journal.latest()
    if entry_dir in journal.entries("ledger.csv"):
        ledger_df, prices_df = (
            read_csv(spark, f"{entry_dir}/{name}.csv", schema)
            for name, schema in _BACKUP_SCHEMAS.items()
        )
    else:
        ledger_df, prices_df = (
            journal.read(name, schema, since=entry_dir)
            for name, schema in _BACKUP_SCHEMAS.items()
        )
    return Backup(ledger_df, prices_df, get_latest_invoice_ts(ledger_df))
