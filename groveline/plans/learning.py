"""Queries that train, evaluate and apply classifiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groveline.functions.values import is_known_class
from groveline.jobs import retraining, training
from groveline.jobs.scoring import score_history, score_table
from groveline.jobs.serving import deployed_model, replay_holdout
from groveline.models import centroid, evaluation, selection
from groveline.models.forest import Forest
from groveline.models.store import TREES_SUBDIR, save_model
from groveline.operators import metrics
from groveline.operators.distribution import repartition_if_needed
from groveline.operators.scaling import Scaler
from groveline.schema import LABEL
from groveline.sources.outputs import SnapshotTable, VersionedFolder
from groveline.sources.storage import new_scratch_path
from groveline.sources.tables import read_table, table_path
from groveline.sources.topics import FolderTopic


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run offline training and return each row's split, with predictions for holdout rows."""
    run = training.train(
        spark, data_dir, new_scratch_path(spark, "model"), training.STANDARD_SETTINGS
    )
    return run.predictions()


def train_and_serve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, replay its holdout set through the streaming stages and compare results."""
    work_dir = new_scratch_path(spark, "train-and-serve")
    training.train(spark, data_dir, f"{work_dir}/model", training.STANDARD_SETTINGS)
    return replay_holdout(spark, f"{work_dir}/model", f"{work_dir}/live")


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a boosted model on all labelled rows, save it and return the training loss per round."""
    training_df = read_table(spark, data_dir, "cover_cells")
    path = new_scratch_path(spark, "model")
    model = training.fit_on_all_rows(training_df, path, training.STANDARD_SETTINGS)
    return training.loss_curve(spark, model)


def boosting_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate on a single holdout set and save the best model."""
    training_df = read_table(spark, data_dir, "cover_cells")
    search_results, best_model = selection.search_settings(
        training_df, selection.around(training.STANDARD_SETTINGS)
    )
    save_model(spark, best_model, new_scratch_path(spark, "model"))
    return search_results


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for every labelled row, using five stratified folds."""
    training_df = read_table(spark, data_dir, "cover_cells")
    path = new_scratch_path(spark, "folds")
    return training.cross_validate(
        training_df, path, settings=training.STANDARD_SETTINGS
    ).predictions()


def resumable_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train in two runs, with the second resuming solely from the first run's checkpoint.

    Return the saved trees, with the training loss for the rounds that report it.
    """
    training_df = read_table(spark, data_dir, "cover_cells")
    settings = training.STANDARD_SETTINGS
    path = new_scratch_path(spark, "model")
    training.fit_resumably(
        training_df, path, settings, pause_at=settings.max_rounds // 2
    )
    model = training.fit_resumably(training_df, path, settings)
    reported_losses = [
        (i, loss) for i, loss in enumerate(model.losses[1:]) if settings.is_reported(i)
    ]
    losses = spark.createDataFrame(reported_losses, "tree_id BIGINT, train_loss DOUBLE")
    trees = spark.read.parquet(
        f"{VersionedFolder(spark, path).location()}/{TREES_SUBDIR}"
    )
    return trees.join(losses, "tree_id", "left")


def retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the raw topic's samples and promote the candidate if it beats the deployed model.

    For each labelled feed row, return predictions from both models and the one served afterwards.
    """
    training_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("cover_cells", "feed_rows")
    )
    raw_topic = FolderTopic(spark, table_path(data_dir, "raw_messages"))
    path = new_scratch_path(spark, "serving")
    retraining.deploy(
        read_table(spark, data_dir, "model_trees"), Scaler.fit(training_df), path
    )
    run = retraining.retrain_and_promote(
        training_df, raw_topic, feed_df, path, training.STANDARD_SETTINGS
    )
    n_train = (
        F.lit(run.report("decision").first().n_train).cast("bigint").alias("n_train")
    )
    prediction_cols = "deployed_pred", "candidate_pred"
    comparison_df = run.predictions().select(
        "row_id", "y_true", n_train, *prediction_cols
    )
    return comparison_df.join(
        retraining.served_predictions(feed_df, path).drop("y_true"), "row_id"
    )


def forest_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random forest's feed predictions before and after a save/load round trip."""
    path = new_scratch_path(spark, "forest")
    forest = Forest.fit(read_table(spark, data_dir, "cover_cells"))
    forest.save(spark, path)
    predictions = forest.predict(
        repartition_if_needed(read_table(spark, data_dir, "feed_rows"))
    )
    comparison_df = Forest.load(spark, path).predict(predictions, "y_pred_reloaded")
    return comparison_df.select(
        "row_id", F.col(LABEL).alias("y_true"), "y_pred", "y_pred_reloaded"
    )


def centroid_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed row by its nearest saved centroid, as a baseline."""
    training_df = read_table(spark, data_dir, "cover_cells")
    scaler = Scaler.fit(training_df)
    centroid_table = SnapshotTable(
        spark, new_scratch_path(spark, "centres"), centroid.CENTROID_SCHEMA
    )
    centroid_table.replace(centroid.compute_centroids(training_df, scaler))
    feed_df = read_table(spark, data_dir, "feed_rows")
    predictions = centroid.predict_nearest_centroid(
        feed_df, scaler, centroid_table.read()
    )
    return predictions.select(
        "row_id", F.col(LABEL).alias("y_true"), "y_pred", "centre_distance"
    )


def batch_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole feed with the deployed model and store the predictions by row ID."""
    return score_table(
        read_table(spark, data_dir, "feed_rows"),
        Scaler.fit(read_table(spark, data_dir, "cover_cells")),
        model_path=table_path(data_dir, "model_trees"),
        output=new_scratch_path(spark, "predictions"),
    )


def backfill_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and score the raw topic's full history in one batch job, e.g. after a model change."""
    history = read_table(spark, data_dir, "raw_messages")
    return score_history(history, *deployed_model(spark, data_dir))


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's accuracy on all labelled feed rows."""
    return metrics.accuracy(_score_feed(spark, data_dir, F.col(LABEL).isNotNull()))


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's precision, recall, F1 and support on labelled feed rows."""
    predictions = _score_feed(spark, data_dir, F.col(LABEL).isNotNull())
    return metrics.classification_report(metrics.count_pairs(predictions))


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's ten largest-margin feed errors per true/predicted label pair."""
    misclassified_df = evaluation.widest_misses(
        _score_feed(spark, data_dir, is_known_class(LABEL))
    )
    return misclassified_df.select(
        "y_true", "y_pred", "place", "row_id", "producer_id", "margin"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model on the feed, setting each feature in turn to its training mean."""
    labelled_df = read_table(spark, data_dir, "feed_rows").filter(is_known_class(LABEL))
    return evaluation.feature_importance(labelled_df, *deployed_model(spark, data_dir))


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's one-vs-rest ROC AUC for each class in the feed."""
    return evaluation.ranking_quality(
        _score_feed(spark, data_dir, is_known_class(LABEL))
    )


def _score_feed(spark: SparkSession, data_dir: str, wanted: Column) -> DataFrame:
    feed_df = read_table(spark, data_dir, "feed_rows").filter(wanted)
    return evaluation.predict_rows(feed_df, *deployed_model(spark, data_dir))
