"""The command line. Spark's master and settings come from ``spark-submit`` or its defaults."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from stockpot.functions.tokens import remove_notes
from stockpot.jobs import discover_jobs
from stockpot.operators.recommender import Recommender
from stockpot.operators.training import (
    TrainingSettings,
    train_with_mllib,
    train_word2vec,
)
from stockpot.plans.catalog.index import sync_index
from stockpot.plans.catalog.updates import (
    edit_quarantine_table,
    merge_edits,
    merge_scrape,
)
from stockpot.plans.corpus.prepare import store_corpus, store_corpus_from_csv
from stockpot.plans.models.train import train_model
from stockpot.plans.search.batch import (
    answer_requests,
    build_export_rows,
    recommendation_export,
)
from stockpot.plans.search.end_to_end import run_all_stages
from stockpot.session import get_submit_session
from stockpot.settings import DEFAULT_KEYWORDS, MIN_SCORE, RESULT_LIMIT
from stockpot.sources.catalogs import corpus_table, open_recommender, read_recipes
from stockpot.sources.models import load_model

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("stockpot").setLevel(logging.INFO)
    arguments.command(get_submit_session(), arguments)


def prepare(spark: SparkSession, given: Arguments) -> None:
    """Clean a folder of CSV files, or a Parquet scrape, into a corpus."""
    if given.parquet:
        store_corpus(spark.read.parquet(given.source), given.corpus, given.overwrite)
    else:
        store_corpus_from_csv(
            spark, given.source, given.corpus, given.overwrite, given.multiline
        )


def train(spark: SparkSession, given: Arguments) -> None:
    """Train a token model on a corpus."""
    settings = {
        field.name: getattr(given, field.name) for field in fields(TrainingSettings)
    }
    trainer = train_with_mllib if given.mllib else train_word2vec
    train_model(spark, given.corpus, given.model, TrainingSettings(**settings), trainer)


def index(spark: SparkSession, given: Arguments) -> None:
    """Embed a corpus for all later searches, or just what has changed since the last time."""
    sync_index(
        read_recipes(spark, given.corpus), load_model(spark, given.model), given.index
    )


def recommend(spark: SparkSession, given: Arguments) -> None:
    """Print the recipes closest to some keywords, one JSON object per line."""
    hits = _load_recommender(spark, given).recommend(
        given.keywords, given.limit, given.min_score
    )
    shown = (
        hits.withColumn("ingredients", remove_notes("ingredients"))
        .toArrow()
        .to_pandas()
    )
    if not shown.empty:
        print(shown.to_json(orient="records", lines=True, force_ascii=False), end="")


def batch(spark: SparkSession, given: Arguments) -> None:
    """Answer a Parquet table of requests into a new Parquet folder."""
    requests = spark.read.parquet(given.requests)
    answer_requests(requests, _load_recommender(spark, given)).write.parquet(
        given.output
    )


def export(spark: SparkSession, given: Arguments) -> None:
    """Export the answers to a table of requests by day, or redo one day."""
    requests = spark.read.parquet(given.requests).select(
        "request_id", "requested_at", "keywords"
    )
    rows = build_export_rows(
        requests.distinct(), _load_recommender(spark, given), given.day
    )
    recommendation_export(spark, given.output).write(rows, given.day)


def add(spark: SparkSession, given: Arguments) -> None:
    """Add the unseen recipes of a Parquet scrape to a corpus."""
    corpus = corpus_table(spark, given.corpus)
    merge_scrape(corpus, spark.read.parquet(given.scrape))
    if not given.defer:
        corpus.compact()


def edit(spark: SparkSession, given: Arguments) -> None:
    """Apply a Parquet log of upserts and deletes to a corpus."""
    edits = spark.read.parquet(given.edits)
    ignored = edit_quarantine_table(spark, given.quarantine)
    corpus = corpus_table(spark, given.corpus)
    merge_edits(corpus, edits, ignored)
    if not given.defer:
        corpus.compact()


def rebuild(spark: SparkSession, given: Arguments) -> None:
    """Run or resume all stages from a Parquet scrape to an answer."""
    model = load_model(spark, given.model) if given.model else None
    search = given.keywords, given.limit, given.min_score
    run_all_stages(
        spark.read.parquet(given.scrape), given.work_folder, model, *search
    ).show()


def run(spark: SparkSession, given: Arguments) -> None:
    """Run a job on a data folder, and show its result or write it as Parquet."""
    folders = {
        name: path
        for name in ("model_folder", "folder")
        if (path := getattr(given, name))
    }
    result = discover_jobs()[given.job](spark, given.data_dir, **folders)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show()


def _load_recommender(spark: SparkSession, given: Arguments) -> Recommender:
    return open_recommender(spark, given.corpus, given.model, given.index)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockpot", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(function: Callable, *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(function.__name__, help=function.__doc__)
        added.set_defaults(command=function)
        for path in paths:
            added.add_argument(path)
        return added

    preparing = command(prepare, "source", "corpus")
    preparing.add_argument(
        "--parquet", action="store_true", help="the source is Parquet, not CSV"
    )
    preparing.add_argument(
        "--multiline", action="store_true", help="allow quoted line breaks"
    )
    preparing.add_argument(
        "--overwrite", action="store_true", help="replace an existing corpus"
    )

    training = command(train, "corpus", "model")
    training.add_argument(
        "--mllib", action="store_true", help="use MLlib, for a small vocabulary"
    )
    for field in fields(TrainingSettings):
        option = "--" + field.name.replace("_", "-")
        training.add_argument(option, type=field.type, default=field.default)

    command(index, "corpus", "model", "index")
    for searching in (
        command(recommend, "corpus", "model", "--index"),
        command(rebuild, "scrape", "work_folder", "--model"),
    ):
        searching.add_argument("--keywords", default=DEFAULT_KEYWORDS)
        searching.add_argument("--limit", type=int, default=RESULT_LIMIT)
        searching.add_argument("--min-score", type=float, default=MIN_SCORE)

    command(batch, "corpus", "model", "requests", "output", "--index")
    exporting = command(export, "corpus", "model", "requests", "output", "--index")
    exporting.add_argument("--day", type=date.fromisoformat, help="only this UTC date")
    for merging in command(add, "corpus", "scrape"), command(
        edit, "corpus", "edits", "quarantine"
    ):
        merging.add_argument(
            "--defer",
            action="store_true",
            help="write only the changes, which just stockpot reads",
        )

    running = command(run)
    running.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="one of: %(choices)s"
    )
    running.add_argument("data_dir")
    running.add_argument("--output")
    running.add_argument(
        "--model-folder", help="where a job that makes a model saves it"
    )
    running.add_argument("--folder", help="where a service job publishes")
    return parser
