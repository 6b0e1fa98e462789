"""Incremental updates to the corpus and its vector index from file and edit streams."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.tokens import digest
from stockpot.operators.cleaning import (
    ROW_ORDER,
    keep_first_per_key,
    is_complete,
    tokenize_recipes,
)
from stockpot.operators.edits import is_ignored, newer_than_stored, winning_edits
from stockpot.operators.embedding import TokenModel
from stockpot.operators.recommender import build_vector_index
from stockpot.operators.sizing import checkpoint, measure
from stockpot.plans.corpus.ingest import unpack_delivery
from stockpot.session import batched_listing
from stockpot.sources.deliveries import read_delivery
from stockpot.sources.folders import escape_glob, new_scratch_path
from stockpot.sources.schemas import RAW_COLUMNS
from stockpot.sources.store import DELETED
from stockpot.sources.tables import Tables
from stockpot.streaming.job import UNLIMITED_FILE_AGE, MAX_FILES_PER_BATCH, StreamJob

_CORPUS_SCHEMA = "id string, name string, ingredients array<string>, steps string, source string, copies bigint"


def read_csv_path_stream(
    spark: SparkSession, csv_dir: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each file arriving in ``csv_dir`` or its subdirectories.

    Streaming parsed records instead would hide files with no records, along with their headers.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
    )
    with batched_listing(spark):
        return reader.load(csv_dir, recursiveFileLookup=True).select("path")


class CorpusIngest(StreamJob):
    """Incrementally maintains a corpus equivalent to batch-cleaning all CSV files received so far.

    Recipes are deduplicated by ingredient list, then by method (``steps``). A new record can
    replace a retained row, allowing another recipe with that row's method into the corpus. The
    ``lists`` table therefore stores the first row per ingredient list, even if it is dropped later.
    Each batch recomputes only its own lists and the methods they affect. The ``methods`` table
    stores the same rows ordered for lookup by method.
    """

    def __init__(
        self, spark: SparkSession, folder: str, names: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self.names = None if names is None else measure(names)
        self.rejected_files = self.table("rejected_files")
        self.lists = self.table("lists", ["list", "method"])
        self.methods = self.table("methods", ["method", "list"])
        self.corpus = self.table("corpus", ["method"])

    def prepare(self, files: DataFrame) -> DataFrame:
        return files.select("path")

    def update(self, batch_df: DataFrame, version: int) -> None:
        # Safe to collect: `read_csv_path_stream` limits the number of paths per batch.
        paths = [escape_glob(file.path) for file in batch_df.collect()]
        if not paths:
            return
        delivery = read_delivery(self.spark, paths, names=self.names).stored()
        self.rejected_files.merge(delivery.rejected_files, version)

        hash_keys = {"list": digest("ingredients"), "method": digest("steps")}
        incoming = keep_first_per_key(
            tokenize_recipes(delivery.records), "ingredients", copies=F.count("*")
        )
        candidates = checkpoint(incoming.withColumns(hash_keys))
        if self.lists.exists(before=version):
            existing = self.lists.read(before=version, among=candidates.select("list"))
            candidates = checkpoint(candidates.unionByName(existing))
        first_per_list = keep_first_per_key(
            candidates, "ingredients", copies=F.sum("copies")
        ).withColumns(hash_keys)
        list_changes = (
            candidates.select(*hash_keys)
            .distinct()
            .join(first_per_list, list(hash_keys), "left")
        )
        list_changes = checkpoint(
            list_changes.withColumn(DELETED, F.col("copies").isNull())
        )
        self.lists.merge(list_changes, version)
        self.methods.merge(list_changes, version)

        affected_methods = measure(candidates.select("method").distinct())
        first_per_method = keep_first_per_key(
            self.methods.read(among=affected_methods), "method", (*ROW_ORDER, "copies")
        )
        corpus_changes = affected_methods.frame.join(first_per_method, "method", "left")
        self.corpus.merge(corpus_changes.withColumn(DELETED, ~is_complete()), version)

    def result(self) -> DataFrame:
        if not self.corpus.exists():
            return self.spark.createDataFrame([], _CORPUS_SCHEMA)
        return self.corpus.read().select(*RAW_COLUMNS, "copies")


class IndexUpserts(StreamJob):
    """Applies a stream of possibly out-of-order edits to the stored vector index of ``catalog``.

    Each entry records its latest edit and deletes leave a tombstone, so stale edits are dropped
    before embedding. Incomplete upserts are written to ``quarantine``.
    """

    def __init__(self, catalog: DataFrame, model: TokenModel, folder: str):
        super().__init__(catalog.sparkSession, folder)
        self.model = model
        self.quarantine = self.table("quarantine", ["edit_id"])
        self.index = self.table("index", ["rec_id"])
        if not self.index.exists():
            null_edit_columns = {
                "last_edited_at": F.lit(None).cast("timestamp"),
                "last_edit_id": F.lit(None).cast("bigint"),
            }
            self.index.replace(
                build_vector_index(catalog, model).withColumns(null_edit_columns)
            )

    def prepare(self, edits: DataFrame) -> DataFrame:
        return edits

    def update(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.merge(batch_df.filter(is_ignored()).distinct(), version)
        edited_ids = batch_df.select("rec_id").distinct()
        existing = self.index.read(before=version, among=edited_ids, with_deleted=True)
        newer_edits = newer_than_stored(
            winning_edits(batch_df, ("ingredients",)), existing
        )
        self.index.merge(
            self.model.embed(newer_edits, "ingredients").drop("ingredients"), version
        )

    def result(self) -> DataFrame:
        return self.index.read().select("rec_id", "last_edit_id", "vector", "norm")


def stream_recipe_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay the source CSV files and return the corpus with ``copies`` per ingredient list."""
    tables = Tables(spark, data_dir)
    files_per_batch = min(
        math.ceil(tables.files().count() / num_batches) or 1, MAX_FILES_PER_BATCH
    )
    csv_dir, file_names = unpack_delivery(tables)
    files = read_csv_path_stream(spark, csv_dir, files_per_batch)
    return CorpusIngest(spark, new_scratch_path(spark, "ingest"), file_names).catch_up(
        files
    )


def stream_index_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the edit log into the catalog's vector index and return the updated index."""
    tables = Tables(spark, data_dir)
    job = IndexUpserts(
        tables.catalog(), tables.model(), new_scratch_path(spark, "index")
    )
    return job.backfill(tables.edit_log())
