"""Row-wise similarity between two token lists, with attribution to the top contributing token."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.matrices import (
    Columns,
    batch_to_columns,
    cosine_similarities,
    row_dot_products,
    segment_sums,
    to_matrix,
    extend_schema,
)
from stockpot.operators.embedding import TokenLists, TokenModel


def score_pairs(
    df: DataFrame, tokens_col: str, other_col: str, model: TokenModel
) -> DataFrame:
    """Replace both token list columns with ``score``, the cosine similarity of their embeddings."""
    pair_columns = {
        "both": F.concat(tokens_col, other_col),
        "first_count": F.size(tokens_col),
    }
    schema = extend_schema(df.drop(tokens_col, other_col).schema, "score double")
    return model.map_lists(
        df.withColumns(pair_columns).drop(tokens_col, other_col),
        "both",
        _score_batch,
        schema,
    )


def with_top_contributing_token(
    df: DataFrame, tokens_col: str, other_col: str, model: TokenModel
) -> DataFrame:
    """Add ``strongest``, the top contributing known token in the sorted list ``tokens_col``.

    A token's contribution is its count times the dot product of its vector with the embedding of
    ``other_col``. Ties go to the token that sorts first. Lists with no known tokens get null.
    """
    embedded = model.embed(df, other_col).select(*df.columns, "vector")
    schema = extend_schema(df.schema, "strongest string")
    return model.map_lists(embedded, tokens_col, _find_top_contributors, schema)


def _score_batch(lists: TokenLists) -> Columns:
    is_second = lists.places >= lists.rows["first_count"].to_numpy()[lists.owners]
    counts = np.bincount(2 * lists.owners + is_second, minlength=2 * len(lists.rows))
    sums = segment_sums(lists.matrix, lists.positions, counts)
    return batch_to_columns(lists.rows) | {
        "score": cosine_similarities(sums[::2], sums[1::2])
    }


def _find_top_contributors(lists: TokenLists) -> Columns:
    dot_products = row_dot_products(
        lists.matrix[lists.positions], to_matrix(lists.rows["vector"])[lists.owners]
    )
    _, group_ids = np.unique(
        lists.owners * len(lists.matrix) + lists.positions, return_inverse=True
    )
    contributions = np.bincount(group_ids, dot_products)[group_ids]
    return batch_to_columns(lists.rows) | {
        "strongest": lists.tokens.take(lists.lowest(-contributions))
    }
