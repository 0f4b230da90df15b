"""Readers of landed raw files: partner CSV snapshots and control trailers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Positional columns of a partner data file, all text as delivered.
PARTNER_FILE_COLUMNS = ["vendor_txn_id", "our_payment_ref", "our_customer_id", "our_loan_id", "txn_date",
                        "amount_inr", "line_type", "txn_status"]
CONTROL_FILE_COLUMNS = ["vendor", "snapshot_date", "trailer_rows", "trailer_paise"]
# <root>/<vendor>/snapshot_date=YYYY-MM-DD/<file>
PARTNER_PATH = r"/([^/]+)/snapshot_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$"
# Stands for "no value" in the CSV reader; it never occurs in delivered text.
NULL_SENTINEL = "\u0000<null>\u0000"


def _text_schema(names) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


def _named(path: Column, root: str, name_root: str | None) -> Column:
    """The file's name, re-rooted under ``name_root`` when files are read from a copy of the landing bucket."""
    if not name_root:
        return path
    local = root.rstrip("/")
    rel = F.regexp_extract(path, f"^(?:file:)?{local}(/.*)$", 1)
    return F.when(rel != "", F.concat(F.lit(name_root.rstrip("/")), rel)).otherwise(path)


def read_partner_files(spark: SparkSession, root: str, name_root: str | None = None,
                       file_glob: str = "data_*.csv.gz") -> DataFrame:
    """Partner data files under ``root`` as eight positional text columns plus vendor, snapshot date and file.

    The header line is skipped, nothing is trimmed, cased or typed. Gzip files
    are not splittable, so each file is one task; repartition afterwards when
    files are large.
    """
    # An unquoted empty field is a missing value; a quoted empty one ("") is empty text as delivered.
    # With the default nullValue of '' Spark would turn both into NULL.
    df = (spark.read.schema(_text_schema(PARTNER_FILE_COLUMNS)).option("header", True).option("escape", '"')
          .option("nullValue", NULL_SENTINEL).option("pathGlobFilter", file_glob)
          .option("recursiveFileLookup", True).csv(root))
    path = F.col("_metadata.file_path")
    return df.select(*PARTNER_FILE_COLUMNS,
                     F.regexp_extract(path, PARTNER_PATH, 1).alias("vendor"),
                     F.regexp_extract(path, PARTNER_PATH, 2).try_cast("date").alias("snapshot_date"),
                     _named(path, root, name_root).alias("_file_name"))


def read_control_files(spark: SparkSession, root: str, name_root: str | None = None,
                       file_glob: str = "*_control.csv") -> DataFrame:
    """Control trailers under ``root``: vendor, snapshot date, row count and paise total, as text."""
    df = (spark.read.schema(_text_schema(CONTROL_FILE_COLUMNS)).option("header", True)
          .option("pathGlobFilter", file_glob).option("recursiveFileLookup", True).csv(root))
    return df.select(*CONTROL_FILE_COLUMNS, _named(F.col("_metadata.file_path"), root, name_root).alias("_file_name"))


def list_landed_files(spark: SparkSession, root: str, file_glob: str = "*") -> DataFrame:
    """Listing of landed files under ``root`` with size, SHA-256 checksum and modification time.

    The ``binaryFile`` source reads each file's bytes in the executors; the
    checksum is computed there, so only one small row per file is produced.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
             .option("recursiveFileLookup", True).load(root))
    return files.select(F.col("path"), F.col("length").alias("size_bytes"),
                        F.sha2(F.col("content"), 256).alias("checksum"),
                        F.col("modificationTime").alias("last_modified"))


SHEET_FILE_COLUMNS = ["product_code", "fee_type", "fee_bps", "flat_fee_inr", "effective_from", "effective_to"]
SETTLEMENT_DATE = r"settlement_date=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def read_api_page_files(spark: SparkSession, root: str, run_date=None, file_glob: str = "*.json",
                        name_root: str | None = None) -> DataFrame:
    """Landed API pages under ``root``: one row per file, its whole text unparsed, with the file name.

    With ``run_date`` only pages whose ``settlement_date=`` folder is on or
    before it are kept.
    """
    df = (spark.read.option("pathGlobFilter", file_glob).option("recursiveFileLookup", True)
          .text(root, wholetext=True))
    path = F.col("_metadata.file_path")
    out = df.select(F.col("value").alias("raw"), _named(path, root, name_root).alias("_file_name"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("_loaded_at"))
    if run_date is not None:
        day = F.regexp_extract("_file_name", SETTLEMENT_DATE, 1)
        out = out.filter(F.when(day != "", day).try_cast("date") <= F.lit(run_date).cast("date"))
    return out


def read_sheet_files(spark: SparkSession, root: str, file_glob: str = "*.csv", name_root: str | None = None
                     ) -> DataFrame:
    """Every fee-sheet pull under ``root`` as six text columns with its file name (which holds the pull time)."""
    df = (spark.read.schema(_text_schema(SHEET_FILE_COLUMNS)).option("header", True)
          .option("nullValue", NULL_SENTINEL).option("pathGlobFilter", file_glob)
          .option("recursiveFileLookup", True).csv(root))
    return df.select(*SHEET_FILE_COLUMNS, _named(F.col("_metadata.file_path"), root, name_root).alias("_file_name"))
