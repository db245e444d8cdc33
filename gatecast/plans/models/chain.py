"""Resumable six-stage pipeline, from landed documents to published forecasts."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from gatecast.plans.features.form import MODEL_SEASON, Period
from gatecast.plans.features.splits import export_splits
from gatecast.plans.features.table import rebuild_features
from gatecast.plans.ingest.load import LoadOptions, load_documents
from gatecast.plans.ingest.parsed import compute_landing_digest
from gatecast.plans.models.evaluation import evaluate_models, intervals_path
from gatecast.plans.models.forecasting import publish
from gatecast.plans.models.learners import Forest, Ridge
from gatecast.plans.models.selection import publish_selected, select_model
from gatecast.plans.models.training import train_model
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FEATURES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineSettings:
    """Load options, modelling period and random forest hyperparameters.

    ``rival`` is an optional challenger model. If set, it is trained too, and ``select_model``
    chooses which model to publish.
    """

    load: LoadOptions = LoadOptions()
    period: Period = MODEL_SEASON
    forest: Forest = Forest()
    rival: Ridge | None = None


def run_pipeline(
    landing: TableFolder,
    warehouse: TableFolder,
    work_folder: TableFolder,
    run_time: datetime | None = None,
    settings: PipelineSettings = PipelineSettings(),
) -> None:
    """Load, build features, split, train, evaluate and publish.

    Features and forecasts are written to the warehouse. ``splits``, ``models`` and ``evaluation``
    are subfolders of ``work_folder``, which also records completed stages. A failed stage stops the
    run. A rerun with the same settings, and the same run time or none, resumes from that stage. If
    new documents have landed in the meantime, it restarts from the beginning to include them.
    """
    splits, models, evaluation = map(
        work_folder.subfolder, ("splits", "models", "evaluation")
    )
    learners = [learner for learner in (settings.forest, settings.rival) if learner]
    model_names = [learner.name for learner in learners]
    inputs = repr((settings, compute_landing_digest(landing)))
    run_time, completed_stages = _load_run_progress(work_folder, run_time, inputs)

    def publish_forecasts() -> None:
        if settings.rival:
            select_model(model_names, splits, models, evaluation)
            publish_selected(splits, models, evaluation, warehouse, run_time)
        else:
            publish(
                intervals_path(evaluation, settings.forest.name), warehouse, run_time
            )

    stages = {
        "load": lambda: load_documents(landing, warehouse, settings.load),
        "features": lambda: rebuild_features(warehouse, warehouse, settings.period),
        "split": lambda: export_splits(warehouse.read(FEATURES), splits),
        "train": lambda: [train_model(learner, splits, models) for learner in learners],
        "evaluate": lambda: evaluate_models(model_names, splits, models, evaluation),
        "publish": publish_forecasts,
    }
    for name, run_stage in stages.items():
        if name in completed_stages:
            log.info("Stage %s is finished already.", name)
            continue
        run_stage()
        completed_stages = [*completed_stages, name]
        work_folder.note(
            run_time=run_time.isoformat(), inputs=inputs, finished=completed_stages
        )


def _load_run_progress(
    work_folder: TableFolder, run_time: datetime | None, inputs: str
) -> tuple[datetime, list[str]]:
    """Return the run time and completed stages, restored from the last run when resuming."""
    last_run = work_folder.notes
    if last_run.get("inputs") == inputs:
        last_run_time = datetime.fromisoformat(last_run["run_time"])
        if run_time == last_run_time or (
            run_time is None and "publish" not in last_run["finished"]
        ):
            return last_run_time, last_run["finished"]
    return run_time or datetime.now(timezone.utc), []
