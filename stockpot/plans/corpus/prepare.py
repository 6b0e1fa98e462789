"""Corpus preparation: tokenize, deduplicate, drop incomplete rows, assign IDs and persist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.tokens import digest, tokenize, remove_notes
from stockpot.operators.cleaning import clean, indexed
from stockpot.plans.corpus.ingest import unpack_delivery
from stockpot.sources.catalogs import corpus_table
from stockpot.sources.deliveries import read_delivery
from stockpot.sources.folders import require_not_exists, new_scratch_path
from stockpot.sources.schemas import RAW_COLUMNS
from stockpot.sources.tables import Tables


def store_corpus(
    scrape: DataFrame, output_dir: str, overwrite: bool = False
) -> DataFrame:
    """Clean ``scrape``, assign IDs, write it to ``output_dir`` as plain Parquet and read it back.

    Fail if the directory exists, unless ``overwrite`` is set. When overwriting, the existing corpus
    remains readable until the new one is fully written.
    """
    if not overwrite:
        require_not_exists(scrape.sparkSession, output_dir)
    return corpus_table(scrape.sparkSession, output_dir).replace(indexed(clean(scrape)))


def store_corpus_from_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    overwrite: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Run `store_corpus` on the records of all files in ``csv_dir`` with a valid header."""
    return store_corpus(
        read_delivery(spark, csv_dir, multiline).records, output_dir, overwrite
    )


def tokenize_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw ingredients, ``tokens`` and display tokens (``shown``) to check the tokenizer."""
    ingredients = Tables(spark, data_dir).scrape().select("id", "source", "ingredients")
    tokenized = ingredients.withColumn("tokens", tokenize("ingredients"))
    return tokenized.withColumn("shown", remove_notes("tokens"))


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus from the merged scrape."""
    return store_corpus(
        Tables(spark, data_dir).scrape(), new_scratch_path(spark, "corpus")
    )


def prepare_corpus_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus from the delivered CSV files."""
    csv_dir, _ = unpack_delivery(Tables(spark, data_dir))
    return store_corpus_from_csv(spark, csv_dir, new_scratch_path(spark, "corpus"))


def prepare_corpus_complete_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus, dropping incomplete rows before deduplication.

    Rows that the standard cleaning order would drop are flagged ``rescued``.
    """
    scrape = Tables(spark, data_dir).scrape()
    content_hash = digest(F.struct(*RAW_COLUMNS)).alias("content")
    baseline = clean(scrape).select(content_hash, F.lit(False).alias("rescued"))
    cleaned = clean(scrape, complete_first=True).select("*", content_hash)
    flagged = cleaned.join(baseline, "content", "left").fillna({"rescued": True})
    return indexed(flagged.drop("content"))
