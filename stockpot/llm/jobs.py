"""Jobs that run each operator on a data directory's full ``documents`` with standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.llm.boilerplate import remove_boilerplate
from stockpot.llm.documents import deduplicate_by_id
from stockpot.llm.exact_duplicates import exact_duplicates, normalize_whitespace
from stockpot.llm.language import identify_language, train_language_model
from stockpot.llm.mixing import cyclic_weights, plan_mix
from stockpot.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from stockpot.llm.pieces import load_vocabulary
from stockpot.llm.quality import judge_quality
from stockpot.llm.repeated_passages import remove_repeated_passages
from stockpot.llm.tokenizing import encode_documents
from stockpot.llm.toxicity import score_toxicity, train_toxicity_model
from stockpot.operators.sizing import ensure_parallelism
from stockpot.sources.tables import Tables

LINES_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS content, generate_subscripts(parts, 1) - 1 AS line
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(content, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core FROM lines
), judged AS (
    SELECT *, core <> '' AND count(DISTINCT [source]) OVER (PARTITION BY core) >= 5 AS removed
    FROM trimmed
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed,
        coalesce(string_agg(content, chr(10) ORDER BY line) FILTER (NOT removed), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, rebuilt.text
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH plain AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM plain WINDOW equal AS (PARTITION BY text)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for evaluation."""
    held_out = _assign_fold(5) == 0
    tables = Tables(spark, data_dir)
    model = train_toxicity_model(
        tables.read("documents"), tables.read("labels").filter(~held_out)
    )
    scored = score_toxicity(_read_documents(spark, data_dir), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    cleaned = remove_boilerplate(_read_documents(spark, data_dir))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents for evaluation."""
    held_out = _assign_fold(4) == 2
    model = train_language_model(
        Tables(spark, data_dir).read("documents").filter(~held_out)
    )
    predictions = identify_language(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter decision and any rejection reason."""
    return judge_quality(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "compression_ratio"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its retained exact duplicate, with a digest for cross-corpus matching."""
    docs = deduplicate_by_id(_read_documents(spark, data_dir).select("doc_id", "text"))
    digests = docs.select(
        "doc_id", F.sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    )
    return exact_duplicates(docs).drop("identity").join(digests, "doc_id")


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier text, with a digest of the kept bytes."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document with the default SentencePiece model and check the round trip."""
    encoded = encode_documents(_read_documents(spark, data_dir), load_vocabulary())
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 5, 2 and 1."""
    docs = _read_documents(spark, data_dir)
    return plan_mix(docs, cyclic_weights(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at an 85% Jaccard threshold and flag the documents to keep."""
    return near_duplicates(
        _read_documents(spark, data_dir), NearDuplicateSettings(min_percent=85)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(Tables(spark, data_dir).read("documents"))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
