"""Infer vectors for out-of-vocabulary tokens from the tokens they co-occur with."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.matrices import Columns, batch_to_columns, to_list_array
from stockpot.functions.tokens import token_set
from stockpot.operators.embedding import TokenLists, TokenModel
from stockpot.operators.linear import weighted_means
from stockpot.operators.sizing import checkpoint, ensure_parallelism

_CONTEXTS_SCHEMA = "members array<string>, known array<string>, vector array<double>"


def infer_vectors(recipes: DataFrame, model: TokenModel) -> DataFrame:
    """Infer vectors for unknown ``ingredients`` transitively linked to known ones by recipes.

    In each iteration, a recipe's context is the mean of its available token vectors, and a token
    without a vector gets the mean of its recipes' contexts. The result has ``token``, ``wave``
    (the 1-based iteration), the number of ``contexts`` and the ``vector``.

    Once a recipe has a context, all of its tokens get a vector. Each iteration therefore needs
    only the recipes still without a context, and only the vectors from the previous iteration.
    """
    pending = ensure_parallelism(
        recipes.select(token_set("ingredients").alias("members"))
    )
    results = []
    for iteration in count(1):
        contexts = model.map_lists(
            pending, "members", _compute_contexts, _CONTEXTS_SCHEMA
        )
        contexts = checkpoint(contexts.filter(F.size("known") < F.size("members")))
        oov_contexts = contexts.filter(F.size("known") > 0).select(
            F.explode(F.array_except("members", "known")).alias("token"),
            F.lit(1).alias("weight"),
            "vector",
        )
        inferred = checkpoint(weighted_means(oov_contexts, "token"))
        results.append(inferred.withColumn("wave", F.lit(iteration)))
        model = TokenModel(inferred)
        pending = contexts.filter(F.size("known") == 0).select("members")
        if model.measured.rows == 0:
            break
    return reduce(DataFrame.union, results).select(
        "token", "wave", F.col("weight").cast("bigint").alias("contexts"), "vector"
    )


def _compute_contexts(lists: TokenLists) -> Columns:
    means = lists.sums() / lists.known_counts.clip(1)[:, None]
    return batch_to_columns(lists.rows) | {
        "known": lists.known_lists(),
        "vector": to_list_array(means),
    }
