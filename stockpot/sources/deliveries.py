"""Ingestion of recipes delivered as CSV files.

Each file is scanned once. Small files are read whole, with the header validated in the same pass.
Large or compressed files have their header validated from the first bytes and are then read line
by line across tasks. Records are parsed with the declared schema. Files with an invalid header and
records with the wrong number of fields are reported without failing the job.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.operators.joins import lookup_join
from stockpot.operators.sizing import Measured, checkpoint
from stockpot.session import batched_listing
from stockpot.settings import get_whole_file_bytes
from stockpot.sources.folders import read_first_bytes, list_hidden_paths, escape_glob
from stockpot.sources.quoting import ends_inside_quotes, join_quoted_lines
from stockpot.sources.schemas import RAW_COLUMNS, RAW_RECIPES_SCHEMA

HEADER = ",".join(RAW_COLUMNS)

# Comma-delimited, with the double quote as both the quote and the escape character.
_CSV_DIALECT = {"sep": ",", "quote": '"', "escape": '"'}
_PERMISSIVE_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "maxColumns": str(1 << 20),
}
_HEADER_PREVIEW_BYTES = 256
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"


@dataclass(frozen=True)
class Delivery:
    """The raw ``text`` of each CSV record or ``rejected`` header, with its ``file_name``."""

    texts: DataFrame

    def stored(self) -> "Delivery":
        """Return a checkpointed copy so that records and rejected files share one file scan."""
        return Delivery(checkpoint(self.texts))

    @property
    def records(self) -> DataFrame:
        """Parsed rows: ``file_name``, recipe columns, ``well_formed`` and ``text`` if malformed."""
        text = F.col("text")
        balanced_text = F.when(
            ends_inside_quotes(text), F.concat(text, F.lit('"'))
        ).otherwise(text)
        fields = F.from_csv(
            balanced_text,
            f"{RAW_RECIPES_SCHEMA}, malformed string",
            _CSV_DIALECT | _PERMISSIVE_OPTIONS,
        )
        well_formed = F.col("fields.malformed").isNull()
        return (
            self.texts.filter(~F.col("rejected"))
            .withColumn("fields", fields)
            .select(
                "file_name",
                *(f"fields.{column}" for column in RAW_COLUMNS),
                well_formed.alias("well_formed"),
                F.when(~well_formed, text).alias("text"),
            )
        )

    @property
    def rejected_files(self) -> DataFrame:
        """The ``file_name`` and invalid ``header`` of each rejected file.

        ``header`` is null for names starting with ``_`` or ``.``, which Spark's readers skip.
        """
        return self.texts.filter("rejected").select(
            "file_name", F.col("text").alias("header")
        )


def read_delivery(
    spark: SparkSession,
    paths: str | list[str],
    multiline: bool = False,
    names: DataFrame | Measured | None = None,
) -> Delivery:
    """Read CSV files recursively from a path or a list of paths.

    Each line is one record, unless ``multiline`` allows line breaks in quoted fields.
    For files written by `unpack_files`, pass the file name mapping it returned as ``names``.
    """
    with batched_listing(spark):
        files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    is_small = (F.col("length") <= get_whole_file_bytes(spark)) & ~F.col("path").rlike(
        _COMPRESSED_FILE_PATTERN
    )
    is_small_by_path = dict(files.select("path", is_small).collect())
    large_paths = [path for path, small in is_small_by_path.items() if not small]
    headers = {
        path: (preview or b"\n").splitlines()[0].decode(errors="replace")
        for path, preview in zip(
            large_paths, read_first_bytes(spark, large_paths, _HEADER_PREVIEW_BYTES)
        )
    }
    lines = _split_files_into_lines(files.filter(is_small))
    if valid_paths := [
        escape_glob(path) for path, header in headers.items() if header == HEADER
    ]:
        lines = lines.union(_extract_large_file_lines(spark.read.text(valid_paths)))
    if multiline:
        lines = join_quoted_lines(lines)
    texts = lines.filter(F.col("rejected") | F.col("text").rlike(r"\S"))
    texts = texts.select("path", "text", "rejected")

    rejected_headers = {
        path: header for path, header in headers.items() if header != HEADER
    }
    rejected_headers |= dict.fromkeys(
        list_hidden_paths(spark, paths) if isinstance(paths, str) else []
    )
    # Spark lists empty files but returns no rows for them.
    input_paths = (unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles())
    rejected_headers |= {
        path: "" for path in input_paths if path not in is_small_by_path
    }
    if rejected_headers:
        rejected_table = pa.table(
            {
                "path": list(rejected_headers),
                "text": pa.array(rejected_headers.values(), pa.string()),
            }
        )
        texts = texts.union(
            spark.createDataFrame(rejected_table).withColumn("rejected", F.lit(True))
        )
    return Delivery(
        _with_file_names(texts, names).select("file_name", "text", "rejected")
    )


def unpack_files(files: DataFrame, folder: str) -> DataFrame:
    """Extract an archive table of ``file_name`` and ``csv_text`` into files in a new ``folder``.

    The original names may be invalid on the file system, so the output uses Spark's part-file
    names. The returned DataFrame maps each file ``number`` to its original ``file_name``.
    """
    numbered = checkpoint(files.withColumn("number", F.monotonically_increasing_id()))
    numbered.select("csv_text").write.option("maxRecordsPerFile", 1).text(folder)
    return numbered.select("number", "file_name")


def _with_file_names(texts: DataFrame, names: DataFrame | Measured | None) -> DataFrame:
    if names is None:
        return texts.withColumn("file_name", F.substring_index("path", "/", -1))
    # Rebuild monotonically_increasing_id from the partition ID and index in the part-file name.
    partition_id = F.substring_index(
        F.substring_index("path", "/part-", -1), "-", 1
    ).cast("long")
    file_index = F.substring_index(F.substring_index("path", "-c", -1), ".", 1).cast(
        "long"
    )
    return lookup_join(
        texts.withColumn("number", F.shiftleft(partition_id, 33) + file_index),
        names,
        "number",
    )


def _split_files_into_lines(files: DataFrame) -> DataFrame:
    """Return each file's data lines, or only its header, flagged ``rejected``, if it is invalid."""
    lines = F.col("lines")
    is_rejected = lines[0] != HEADER
    output_lines = F.when(is_rejected, F.slice(lines, 1, 1)).otherwise(
        F.slice(lines, 2, F.size(lines))
    )
    text = F.replace(F.col("content").cast("string"), F.lit("\r\n"), F.lit("\n"))
    split_lines = F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n")
    return files.select("path", split_lines.alias("lines")).select(
        "path",
        is_rejected.alias("rejected"),
        F.lit(0).alias("split"),
        F.posexplode(output_lines).alias("position", "text"),
    )


def _extract_large_file_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of large files with their path, split and position, excluding headers."""
    escaped_path = F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    lines_with_metadata = lines.select(
        F.url_decode(escaped_path).alias("path"),
        F.lit(False).alias("rejected"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("text"),
    )
    return lines_with_metadata.mapInArrow(_drop_headers, lines_with_metadata.schema)


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file's first split, removing headers without a shuffle."""
    previous_path = pa.array([""])
    for batch in filter(len, batches):
        is_first_split = pc.equal(batch["split"], 0)
        paths = pc.if_else(is_first_split, batch["path"], "").cast(pa.string())
        is_new_path = pc.not_equal(paths, pa.concat_arrays([previous_path, paths[:-1]]))
        previous_path = paths[-1:]
        yield batch.filter(pc.invert(pc.and_(is_first_split, is_new_path)))
