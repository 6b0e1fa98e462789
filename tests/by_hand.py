"""Plain Python table readers and helpers for brute-force reference implementations of the jobs."""

from collections import Counter
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def tokenize(text: str | None) -> list[str]:
    return [] if text is None else sorted(text.replace("'", "").split(", "))


def top_k(scores: dict, limit: int = 5, min_score: float = 0.6) -> list[tuple]:
    """Return the top ``limit`` (rank, key, score) tuples that meet ``min_score``."""
    eligible_keys = [
        key for key, score in scores.items() if round(score, 9) >= min_score
    ]
    top_keys = sorted(eligible_keys, key=lambda key: (-round(scores[key], 9), key))[
        : max(limit, 0)
    ]
    return [(rank, key, scores[key]) for rank, key in enumerate(top_keys, start=1)]


def diverse_top_k(scores: dict, unit_vectors, limit: int) -> list[tuple]:
    """Return (rank, key, score) tuples ranked by maximal marginal relevance (MMR)."""
    remaining = {key for _, key, _ in top_k(scores, len(scores))}
    selected = []

    def mmr_score(key) -> float:
        similarities = [
            float(unit_vectors[key] @ unit_vectors[selected_key])
            for selected_key in selected
        ]
        return 0.7 * scores[key] - 0.3 * max(similarities) if selected else scores[key]

    while remaining and len(selected) < limit:
        [(_, selected_key, _)] = top_k(
            {key: mmr_score(key) for key in remaining}, 1, -1
        )
        remaining.remove(selected_key)
        selected.append(selected_key)
    return [(rank, key, scores[key]) for rank, key in enumerate(selected, start=1)]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        previous_row, row = row, [row[0] + 1]
        for position, target_char in enumerate(target):
            substitution_cost = previous_row[position] + (source_char != target_char)
            row.append(
                min(row[-1] + 1, previous_row[position + 1] + 1, substitution_cost)
            )
    return row[-1]


class ByHand:
    def __init__(self, data_dir: str | Path):
        self.folder = Path(data_dir)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    @cached_property
    def model(self) -> dict[str, np.ndarray]:
        return {
            row["token"]: np.array(row["vector"]) for row in self.rows("token_vectors")
        }

    @cached_property
    def recipes(self) -> dict[int, list[str]]:
        return {
            row["rec_id"]: row["ingredients"] for row in self.rows("recipe_catalog")
        }

    @cached_property
    def requests(self) -> dict[int, list[str]]:
        rows = self.rows("keyword_requests")
        return {row["request_id"]: tokenize(row["keywords"]) for row in rows}

    @cached_property
    def holders(self) -> Counter:
        return Counter(
            token for tokens in self.recipes.values() for token in set(tokens)
        )

    def holds(self, tokens: list[str]) -> np.ndarray:
        """Return a binary recipe-by-token matrix marking which ``tokens`` each recipe contains."""
        return np.array(
            [
                [t in ingredients for t in tokens]
                for ingredients in self.recipes.values()
            ],
            float,
        )

    def did_you_mean(self, query_token: str) -> tuple[str | None, int | None]:
        vocabulary = filter(None, self.model)
        distance, _, token = min(
            (edit_distance(query_token, t), -self.holders[t], t) for t in vocabulary
        )
        return (token, distance) if distance <= 2 else (None, None)

    def mean(self, tokens: list[str]) -> np.ndarray:
        vectors = (self.model[token] for token in tokens if token in self.model)
        return sum(vectors, np.zeros(100)) / max(len(tokens), 1)

    def units(self, token_lists: dict[int, list[str]]) -> dict[int, np.ndarray]:
        means = {key: self.mean(tokens) for key, tokens in token_lists.items()}
        return {
            key: mean / np.linalg.norm(mean)
            for key, mean in means.items()
            if mean.any()
        }

    def scores(self, token_lists: dict[int, list[str]]) -> dict[int, dict[int, float]]:
        """Return the cosine similarity of each token list to each recipe, skipping zero vectors."""
        recipe_vectors = self.units(self.recipes)
        matrix = np.array(list(recipe_vectors.values()))
        return {
            key: dict(zip(recipe_vectors, (matrix @ unit_vector).tolist()))
            for key, unit_vector in self.units(token_lists).items()
        }
