"""Fit, save and load models together with their feature encoding."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatecast.parallel import run_in_parallel
from gatecast.plans.features.splits import TRAIN, VALID, read_split
from gatecast.plans.models.encoding import FeatureEncoding
from gatecast.plans.models.learners import LEARNERS, Learner, Regressor
from gatecast.plans.models.scoring import error_metrics
from gatecast.sources.folders import Commit, TableFolder
from gatecast.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AttendanceModel:
    """A fitted regressor with the imputation values and categories used to train it."""

    learner: Learner
    encoding: FeatureEncoding
    regressor: Regressor

    @classmethod
    def fit(
        cls, learner: Learner, train: DataFrame, encoding: FeatureEncoding | None = None
    ) -> AttendanceModel:
        """Fit a model. Pass ``encoding`` to reuse one already fitted on the same training data."""
        encoding = encoding or FeatureEncoding.learn(train)
        return cls(learner, encoding, learner.fit(train, encoding))

    @classmethod
    def load(cls, models: TableFolder, name: str) -> AttendanceModel:
        """Load the latest model saved as ``name``. Raises ``FileNotFoundError`` if none exists."""
        folder = models.subfolder(name)
        categories = folder.read("categories")
        learner = LEARNERS[folder.notes["learner"]](**folder.notes["settings"])
        encoding = FeatureEncoding(**folder.notes["encoding"], categories=categories)
        return cls(learner, encoding, learner.model_type.load(folder))

    def save(self, commit: Commit) -> None:
        encoding_params = dict(vars(self.encoding))
        commit.replace("categories", encoding_params.pop("categories"))
        self.regressor.save(commit)
        settings = asdict(self.learner)
        commit.notes.update(
            learner=self.learner.name, settings=settings, encoding=encoding_params
        )

    def predict(self, games: DataFrame) -> DataFrame:
        """Add ``pred_attendance``, which is never null, even for missing or unseen inputs."""
        scored = self.regressor.predict(games, self.encoding)
        return scored.select(*games.columns, col("prediction").alias("pred_attendance"))


def train_models(
    learners: Sequence[Learner], splits: TableFolder, models: TableFolder
) -> None:
    """Run ``train_model`` for all learners in parallel, fitting their shared encoding once."""
    with scratch_scope(models.spark):
        encoding = FeatureEncoding.learn(read_split(splits, TRAIN))
        jobs = (
            partial(train_model, learner, splits, models, encoding)
            for learner in learners
        )
        run_in_parallel(models.spark, *jobs)


def train_model(
    learner: Learner,
    splits: TableFolder,
    models: TableFolder,
    encoding: FeatureEncoding | None = None,
) -> DataFrame:
    """Fit on the training split, save under the learner's name, and return validation predictions.

    Validation MAE, RMSE and R2 are logged and stored in the saved model's notes.
    """
    with scratch_scope(models.spark), models.subfolder(learner.name).commit() as commit:
        model = AttendanceModel.fit(learner, read_split(splits, TRAIN), encoding)
        columns = ["game_id", "game_date", "attendance", "pred_attendance"]
        scored = model.predict(read_split(splits, VALID)).select(*columns)
        predictions, _ = run_in_parallel(
            models.spark,
            lambda: commit.replace("valid_predictions", scored),
            lambda: model.save(commit),
        )
        commit.notes["validation"] = error_metrics(predictions).first().asDict()
    log.info("Validation of %s: %s", learner.name, commit.notes["validation"])
    return predictions
