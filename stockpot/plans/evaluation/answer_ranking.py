"""Train a ranking model on user selections to predict each hit's selection probability."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpot.functions.times import utc_date
from stockpot.operators.joins import lookup_join_derived
from stockpot.operators.recommender import Recommender, SearchLog
from stockpot.operators.sizing import checkpoint
from stockpot.sources.folders import new_scratch_path
from stockpot.sources.tables import Tables

# Features use only the search and its hits, never selections, to avoid label leakage.
_FEATURE_EXPRESSIONS = {
    "closeness": "score",
    "remoteness": "sqrt(greatest(1 - score, 0))",
    "behind_best": "best_score - score",
    "reciprocal_rank": "1 / rank",
    "name_is_first": "double(name_rank = 1)",
    "keywords_used": "used / typed",
    "recipe_covered": "used / listed",
    "log_used": "ln(1 + used)",
    "log_typed": "ln(typed)",
}
_INPUT_COLUMNS = ("score", "best_score", "rank", "name_rank", "used", "typed", "listed")


def build_hit_features(requests: DataFrame, recommender: Recommender) -> DataFrame:
    """Return the top five hits per distinct request with the ranking model's input columns."""
    log = SearchLog(requests)
    searches = checkpoint(log.searches())
    hits = recommender.answer(searches).join(searches, "search")
    hit_features = recommender.with_details(hits, "name", "ingredients").withColumns(
        {
            "used": F.size(F.array_intersect("tokens", "ingredients")),
            "typed": F.size(F.array_distinct("tokens")),
            "listed": F.size(F.array_distinct("ingredients")),
        }
    )

    def with_window_features(df: DataFrame, search_keys: list[str]) -> DataFrame:
        best_score = F.max("score").over(Window.partitionBy(*search_keys))
        name_rank = F.min("rank").over(Window.partitionBy(*search_keys, "name"))
        return df.withColumns({"best_score": best_score, "name_rank": name_rank})

    request_searches = log.requests.select("request_id", "requested_at", "search")
    features = lookup_join_derived(
        request_searches, hit_features, "search", with_window_features
    )
    return features.select(
        "request_id", "requested_at", "rec_id", "name", *_INPUT_COLUMNS
    )


def fit_ranking_model(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``selected`` from `build_hit_features` output."""
    examples = labelled.groupBy(
        *_INPUT_COLUMNS, F.col("selected").cast("double").alias("label")
    ).count()
    # Add a pseudo-example of weight 0.5 per class as a prior. This keeps the fit defined when the
    # log is empty or has no selections yet.
    prior = labelled.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(1).alias(column) for column in _INPUT_COLUMNS), "id", F.lit(0.5)
    )
    features = ", ".join(
        f"{value} AS {name}" for name, value in _FEATURE_EXPRESSIONS.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features} FROM __THIS__"),
        VectorAssembler(inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"),
        LogisticRegression(weightCol="count", regParam=1e-3, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(checkpoint(examples.union(prior)))


def predict_selections(model: PipelineModel, hits: DataFrame) -> DataFrame:
    """Add the predicted selection ``probability`` to the output of `build_hit_features`."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(hits).select(*hits.columns, probability)


def train_and_validate(
    hits: DataFrame, selections: DataFrame, model_folder: str
) -> DataFrame:
    """Fit on the training hits, save the model, and return predictions for ``held_out`` hits."""
    positives = selections.select(
        "request_id", "name", F.lit(True).alias("selected")
    ).distinct()
    labelled = hits.join(positives, ["request_id", "name"], "left").fillna(
        {"selected": False}
    )
    labelled = checkpoint(labelled)
    model = fit_ranking_model(labelled.filter(~F.col("held_out")))
    model.save(model_folder)
    return predict_selections(model, labelled.filter("held_out"))


def learn_answer_ranking(
    spark: SparkSession, data_dir: str, held_out_days: int = 3
) -> DataFrame:
    """Predict selection probabilities for the latest days' hits, training only on earlier days."""
    tables = Tables(spark, data_dir)
    day = F.unix_date(utc_date("requested_at"))
    days = tables.request_log().select(day.alias("day")).distinct()
    latest_days = [row.day for row in days.orderBy(F.desc("day")).take(held_out_days)]
    hits = build_hit_features(tables.requests("requested_at"), tables.recommender())
    predictions = train_and_validate(
        hits.withColumn("held_out", day.isin(latest_days)),
        tables.selections(),
        new_scratch_path(spark, "ranking"),
    )
    return predictions.select(
        "request_id", "rec_id", "score", "selected", "probability"
    )
