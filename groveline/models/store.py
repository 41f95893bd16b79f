"""Model persistence. Each version under a model path contains a scaler and its trees."""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from groveline.models.boosting import BoostedTrees, BoostingSettings
from groveline.models.histograms import Candidates
from groveline.models.trees import TreeModel, collect_trees
from groveline.operators.scaling import Scaler
from groveline.session import run_concurrently
from groveline.sources.outputs import VersionedFolder
from groveline.sources.storage import Folder

SCALER_SUBDIR = "scaler"
TREES_SUBDIR = "trees"
_CHECKPOINT_FILE = "progress.json"


def write_model(spark: SparkSession, model: BoostedTrees, folder: str) -> None:
    """Write trees and scaler statistics as two Parquet tables in a new folder."""
    write_trees_and_scaler(
        spark.createDataFrame(model.ensemble.to_arrow()).coalesce(1),
        model.scaler,
        folder,
    )


def write_trees_and_scaler(trees_df: DataFrame, scaler: Scaler, folder: str) -> None:
    """Write a DataFrame of trees and its scaler in the same layout as ``write_model``."""
    spark = trees_df.sparkSession
    run_concurrently(
        spark,
        lambda: trees_df.write.parquet(f"{folder}/{TREES_SUBDIR}"),
        lambda: scaler.write(spark, f"{folder}/{SCALER_SUBDIR}"),
    )


def write_checkpoint(spark: SparkSession, model: BoostedTrees, folder: str) -> None:
    """Write the model and all state needed to resume training exactly where it stopped."""
    write_model(spark, model, folder)
    state = {
        name: getattr(model, name) for name in ("n_rows", "tests", "losses", "growing")
    }
    state["settings"] = asdict(model.settings)
    state["candidates"] = [array.tolist() for array in model.candidates]
    Folder(spark, folder).write_text(_CHECKPOINT_FILE, json.dumps(state))


def read_checkpoint(spark: SparkSession, folder: str) -> BoostedTrees:
    """Restore the model and training state written by ``write_checkpoint``."""
    state = json.loads(Folder(spark, folder).read_text(_CHECKPOINT_FILE))
    return BoostedTrees(
        settings=BoostingSettings(**state.pop("settings")),
        scaler=Scaler.read(spark, f"{folder}/{SCALER_SUBDIR}"),
        candidates=Candidates(*map(np.array, state.pop("candidates"))),
        values=list(
            collect_trees(spark.read.parquet(f"{folder}/{TREES_SUBDIR}")).values
        ),
        **state,
    )


def read_model(spark: SparkSession, folder: str) -> tuple[Scaler, TreeModel]:
    """Read the scaler and trees written by ``write_model``."""
    scaler, trees = run_concurrently(
        spark,
        lambda: Scaler.read(spark, f"{folder}/{SCALER_SUBDIR}"),
        lambda: TreeModel.read(spark, f"{folder}/{TREES_SUBDIR}"),
    )
    return scaler, trees


def save_model(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Save the model as the current version under ``path``."""
    with VersionedFolder(spark, path).replacing() as version_path:
        write_model(spark, model, version_path)


def load_trees(spark: SparkSession, path: str) -> TreeModel:
    """Load trees from the current model version, or from an unversioned table at ``path``."""
    return TreeModel.read(spark, _resolve_artifact_path(spark, path, TREES_SUBDIR))


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load the scaler from the current version, or from an unversioned statistics table at ``path``."""
    return Scaler.read(spark, _resolve_artifact_path(spark, path, SCALER_SUBDIR))


def _resolve_artifact_path(spark: SparkSession, path: str, subdir: str) -> str:
    versions = VersionedFolder(spark, path)
    latest_version = versions.latest()
    return (
        path
        if latest_version is None
        else f"{versions.location(latest_version)}/{subdir}"
    )
