"""Text corpus pipeline: language filtering, exact and near deduplication, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve their input columns,
regardless of name. All stages support empty DataFrames and texts of any length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.llm.documents import exclude_documents
from stockpot.llm.exact_duplicates import exact_duplicates
from stockpot.llm.language import has_letter, identify_language, train_language_model
from stockpot.llm.mixing import apply_mix, cyclic_weights, plan_mix
from stockpot.llm.near_duplicates import near_duplicates
from stockpot.llm.pieces import load_vocabulary
from stockpot.llm.tokenizing import encode_documents
from stockpot.operators.sizing import ensure_parallelism, checkpoint_to_parquet
from stockpot.sources.tables import Tables

# Low enough to keep a text that is half in one language and half in another.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows whose text is mostly in one of the languages labeled in ``lang``.

    Texts in an unseen script are dropped, but an unknown language in a known script may be
    classified as a related language. A row's own ``lang`` may be null. Texts without letters are
    dropped, including null and empty ones; if there are no labeled rows to train on, this is the
    only filter. Duplicate rows get the same result.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    scored_df = identify_language(
        ensure_parallelism(docs).select(F.struct("*").alias("row"), "text"), model
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest ``doc_id``.

    Null text is treated as empty. Rows with a null id are dropped and ids are deduplicated.
    """
    return exclude_documents(
        docs, exact_duplicates(ensure_parallelism(docs)).filter(~F.col("kept"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of 80% similar texts.

    Texts without words are all kept. Rows with a null id are dropped and ids are deduplicated.
    """
    return exclude_documents(
        docs, near_duplicates(ensure_parallelism(docs)).filter(~F.col("kept"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 5, 2 and 1, null source last.

    Upsampled documents appear as duplicate rows. Texts without words and rows with a null id are
    dropped, and input ids are deduplicated.
    """
    return apply_mix(docs, plan_mix(ensure_parallelism(docs), cyclic_weights(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all rows, including duplicates. Null text gives null ids; empty text gives no ids."""
    encoded_df = encode_documents(ensure_parallelism(docs), load_vocabulary())
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each to the shared folder."""
    docs = Tables(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
