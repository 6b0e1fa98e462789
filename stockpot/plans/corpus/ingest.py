"""Ingestion of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.sources.deliveries import read_delivery, unpack_files
from stockpot.sources.folders import new_scratch_path
from stockpot.sources.store import StoredTable
from stockpot.sources.tables import Tables


def ingest_folder(
    spark: SparkSession,
    csv_dir: str,
    report_dir: str,
    multiline: bool = False,
    names: DataFrame | None = None,
) -> DataFrame:
    """Read all records from files in ``csv_dir`` with a valid header, adding a ``well_formed`` flag.

    Files with an unexpected header are listed in the ``rejected_files`` table under ``report_dir``.
    Records without exactly five fields are copied to the ``quarantine`` table next to it.
    """
    delivery = read_delivery(spark, csv_dir, multiline, names).stored()
    records = delivery.records
    malformed = records.filter(~F.col("well_formed")).select("file_name", "text")
    StoredTable(spark, f"{report_dir}/rejected_files").replace(delivery.rejected_files)
    StoredTable(spark, f"{report_dir}/quarantine").replace(malformed)
    return records.drop("text")


def unpack_delivery(tables: Tables) -> tuple[str, DataFrame]:
    """Extract the archived CSV files to a scratch directory; return its path and the file names."""
    csv_dir = new_scratch_path(tables.spark, "delivery")
    return csv_dir, unpack_files(tables.files(), csv_dir)


def ingest_recipe_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files with one record per line, so a quoted line break splits a record."""
    csv_dir, names = unpack_delivery(Tables(spark, data_dir))
    return ingest_folder(spark, csv_dir, new_scratch_path(spark, "ingest"), names=names)


def ingest_multiline_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files preserving quoted line breaks, and keep only five-field records."""
    csv_dir, names = unpack_delivery(Tables(spark, data_dir))
    report_dir = new_scratch_path(spark, "ingest")
    records = ingest_folder(spark, csv_dir, report_dir, multiline=True, names=names)
    return records.filter("well_formed").drop("well_formed")
