"""Evaluate a candidate model on user selections and promote it if it beats the saved model."""

import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.operators.embedding import TokenModel
from stockpot.operators.recommender import Recommender
from stockpot.operators.vector_checks import build_validated_model
from stockpot.plans.catalog.index import store_index
from stockpot.plans.search.batch import join_selections_to_requests, with_selected_hits
from stockpot.sources.catalogs import open_recommender
from stockpot.sources.folders import list_child_names, make_folder, new_scratch_path
from stockpot.sources.models import save_model
from stockpot.sources.tables import Tables

_UNDO = "undo"


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned model and index pairs stored in ``folder``, one of which is active.

    ::

        folder/pairs/1f0c…/model/, index/
        folder/switches/000000-1f0c…/, 000001-9a2e…/, 000002-undo/

    Each switch is committed by creating an empty marker folder after the pair is fully written.
    Previous versions are retained.
    """

    spark: SparkSession
    folder: str

    def switch_to(self, model: TokenModel, catalog: DataFrame) -> None:
        """Save ``model`` and its index of ``catalog``, then activate both atomically."""
        version_id = uuid.uuid4().hex[:12]
        saved_model = save_model(model, f"{self.folder}/pairs/{version_id}/model")
        store_index(catalog, saved_model, f"{self.folder}/pairs/{version_id}/index")
        self._log(version_id)

    def undo(self) -> None:
        """Roll back to the version that the active one replaced."""
        if len(self._succession()) < 2:
            raise ValueError(f"{self.folder} has no earlier model to go back to")
        self._log(_UNDO)

    def recommender(self, corpus_path: str) -> Recommender:
        """Load the active version's recommender. Its index must be built from ``corpus_path``."""
        if not (versions := self._succession()):
            raise FileNotFoundError(f"{self.folder} has no model in service")
        path = f"{self.folder}/pairs/{versions[-1]}"
        return open_recommender(
            self.spark, corpus_path, f"{path}/model", f"{path}/index"
        )

    def _succession(self) -> list[str]:
        versions = []
        for switch in self._switches():
            target = switch.partition("-")[2]
            versions = versions[:-1] if target == _UNDO else [*versions, target]
        return versions

    def _switches(self) -> list[str]:
        return list_child_names(self.spark, f"{self.folder}/switches")

    def _log(self, target: str) -> None:
        make_folder(
            self.spark, f"{self.folder}/switches/{len(self._switches()):06d}-{target}"
        )


def promote_better_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deploy to ``folder`` the model whose hits include more of the recipes that users selected.

    Returns each ``model`` with its ``vocabulary`` size, the number of ``selections`` evaluated and
    ``found``, and whether it is now ``served``. Ties go to the saved model.
    """
    tables = Tables(spark, data_dir)
    recommenders = {
        "saved": tables.recommender(),
        "candidate": Recommender(
            tables.catalog(), build_validated_model(tables.candidate_vectors())
        ),
    }
    log = join_selections_to_requests(tables.selections(), tables.requests())
    report = []
    for name, recommender in recommenders.items():
        resolved = with_selected_hits(log, recommender)
        counts = resolved.agg(
            F.count("*").alias("selections"), F.count("hit").alias("found")
        )
        model_info = {"model": name, "vocabulary": recommender.model.measured.rows}
        report.append(model_info | counts.first().asDict())
    best_model_name = max(report, key=lambda row: row["found"])["model"]
    registry = ModelRegistry(spark, folder or new_scratch_path(spark, "served"))
    registry.switch_to(recommenders[best_model_name].model, tables.catalog())
    is_served = F.col("model") == best_model_name
    return spark.createDataFrame(pa.Table.from_pylist(report)).withColumn(
        "served", is_served
    )
