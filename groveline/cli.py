"""Command-line interface with one subcommand per job. See ``python -m groveline --help``."""

import argparse
import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from groveline.jobs import exports, publishing, retraining, scoring, serving, training
from groveline.jobs.any_table import standardise_table
from groveline.jobs.ingest import CsvIngest, read_labelled
from groveline.jobs.scalers import ScalerStore
from groveline.models.boosting import BoostingSettings
from groveline.plans.catalog import QUERIES
from groveline.schema import DEFAULT_BATCH_SIZE, DEFAULT_SEED, FEATURES
from groveline.session import get_session
from groveline.sources.csv_files import header_features, read_lines
from groveline.sources.divided import PartitionedTable
from groveline.sources.tables import build_default_class_table
from groveline.sources.topics import open_topic
from groveline.streaming import monitors
from groveline.streaming.archive import TopicArchive
from groveline.streaming.consumer import Consumer
from groveline.streaming.file_publisher import CsvFolderPublisher
from groveline.streaming.history import PredictionHistory
from groveline.streaming.producer_series import ProducerSeries
from groveline.streaming.system import Topics, run_until

_MAX_DISPLAY_ROWS = 100
_TOPIC_HELP = "a folder, perhaps with ?messages_per_file=N, or kafka://host:port/topic"
_POSITIONAL_ARG_HELP = {
    "data": "labelled rows: a data folder, a .parquet table, or a CSV file or folder",
    "data_dir": "a data folder",
    "csv": "a CSV file or folder",
    "model": "the folder that holds the versions of a model",
    "scaler": "the folder that holds the versions of the scaler statistics",
    "training": "a saved model or scaler, or labelled rows to fit a scaler on",
    "source": f"the topic to read: {_TOPIC_HELP}",
    "target": f"the topic to write: {_TOPIC_HELP}",
    "folder": "where read positions, state and tables are kept from run to run",
    "output": "the folder to write to",
    "table": "the folder or file of a stored table",
    "holdout": "labelled rows to judge the models on, in any form that data may have",
}
_MONITORS = {
    "history": PredictionHistory,
    "hourly-accuracy": monitors.HourlyAccuracy,
    "producer-confusion": monitors.ConfusionByProducer,
    "producer-series": ProducerSeries,
    "producer-status": monitors.ProducerStatus,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("groveline").setLevel(logging.INFO)
    args.run(get_session(args.master), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="groveline", description="Train, serve and monitor a classifier."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, positionals: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for arg_name in positionals.split():
            subparser.add_argument(arg_name, help=_POSITIONAL_ARG_HELP[arg_name])
        return subparser

    feature_opts = ArgumentParser(add_help=False)
    feature_opts.add_argument(
        "--features-of", metavar="CSV", help="take the features from this header"
    )
    seed_opts = ArgumentParser(add_help=False)
    seed_opts.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="decides the split"
    )
    stream_opts = ArgumentParser(add_help=False)
    stream_opts.add_argument(
        "--drain", action="store_true", help="stop once the input is worked off"
    )
    stream_opts.add_argument(
        "--interval", default="1 second", help="the time between steps"
    )
    stream_opts.add_argument(
        "--max-per-step", type=int, help="a limit on messages or files per step"
    )
    consumer_opts = ArgumentParser(add_help=False, parents=[stream_opts])
    consumer_opts.add_argument(
        "--remember-for", help="how long redeliveries are known, as in '7 days'"
    )
    stage_opts = ArgumentParser(add_help=False, parents=[consumer_opts])
    stage_opts.add_argument(
        "--strict", action="store_true", help="fail on a faulty message"
    )
    broker_opts = ArgumentParser(add_help=False)
    broker_opts.add_argument(
        "--servers", help="Kafka brokers that hold the topics, instead of folders"
    )
    tree_opts = ArgumentParser(add_help=False)
    defaults = training.STANDARD_SETTINGS
    tree_opts.add_argument(
        "--depth", type=int, default=defaults.depth, help="tests per tree"
    )
    tree_opts.add_argument(
        "--rate", type=float, default=defaults.learning_rate, help="learning rate"
    )
    tree_opts.add_argument(
        "--rounds", type=int, default=defaults.max_rounds, help="trees to fit"
    )
    tree_opts.add_argument(
        "--min-gain", type=float, help="stop once rounds lower the loss by less"
    )

    add_command("train", _train, "data model", feature_opts, seed_opts, tree_opts)
    boost_parser = add_command("boost", _boost, "data model", feature_opts, tree_opts)
    boost_parser.add_argument(
        "--pause-at", type=int, help="end this run at so many trees"
    )
    add_command("retrain", _retrain, "data source holdout model", tree_opts)
    add_command("split", _split, "data output", feature_opts, seed_opts)
    fit_scaler_parser = add_command(
        "fit-scaler", _fit_scaler, "data scaler", feature_opts
    )
    fit_scaler_parser.add_argument(
        "--merge", metavar="NAME", help="add the rows once, under this name"
    )
    add_command("ingest", _ingest, "csv output", feature_opts)
    add_command("predict", _predict, "data model output")

    publish_parser = add_command("publish", _publish, "data_dir target")
    publish_parser.add_argument(
        "--progress", help="send only rows that are new since the last run here"
    )
    standardise_parser = add_command("standardise", _standardise, "table folder")
    standardise_parser.add_argument(
        "--label", required=True, help="the column of whole-number labels"
    )
    standardise_parser.add_argument(
        "--ids", nargs="*", default=[], help="numeric columns that are no features"
    )
    publish_csv_parser = add_command(
        "publish-csv", _publish_csv, "csv target", feature_opts
    )
    publish_csv_parser.add_argument(
        "--producer", type=int, default=0, help="the id in the message key"
    )
    publish_csv_parser.add_argument(
        "--batch-size", type=int, default=DEFAULT_BATCH_SIZE, help="in rows"
    )
    add_command("watch", _watch, "csv target folder", feature_opts, stream_opts)
    add_command(
        "scale", _scale, "training source target folder", feature_opts, stage_opts
    )
    add_command("score", _score, "model source target folder", stage_opts)
    measure_parser = add_command("measure", _measure, "source folder", stage_opts)
    measure_parser.add_argument(
        "--classes", help="a Parquet table of cover_type and class_name"
    )
    add_command("archive", _archive, "source folder", consumer_opts)
    monitor_parser = add_command("monitor", _monitor, "source folder", consumer_opts)
    monitor_parser.add_argument("summary", choices=_MONITORS)
    add_command("compact", _compact, "table")
    add_command(
        "serve", _serve, "training model folder", feature_opts, stage_opts, broker_opts
    )
    add_command("live", _live, "data_dir folder", broker_opts)
    add_command("replay", _replay, "model folder")

    query_parser = add_command("query", _query, "data_dir")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    return parser


def _train(spark: SparkSession, args: Namespace) -> None:
    """Profile and split labelled rows, fit scaler and trees, evaluate and save them."""
    settings = _build_boosting_settings(args)
    run = training.train(
        spark,
        args.data,
        args.model,
        settings,
        args.seed,
        _resolve_features(spark, args),
    )
    print(run.report("accuracy").first().report_line)
    _show(run.report("classification_report").orderBy("row_name"))
    print(f"Saved in {run.folder}")


def _boost(spark: SparkSession, args: Namespace) -> None:
    """Fit on all labelled rows with checkpointing. Rerun to resume after an interruption."""
    labelled_df = read_labelled(spark, args.data, _resolve_features(spark, args))
    model = training.fit_resumably(
        labelled_df, args.model, _build_boosting_settings(args), args.pause_at
    )
    print(
        f"{len(model.ensemble)} trees; {'complete' if model.is_complete() else 'paused'}"
    )


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain on labelled rows and raw topic samples; promote the new model if it scores better."""
    features = serving.open_scaler(spark, args.model).features
    train_df, holdout_df = (
        read_labelled(spark, path, features) for path in (args.data, args.holdout)
    )
    raw_topic = open_topic(spark, args.source)
    run = retraining.retrain_and_promote(
        train_df, raw_topic, holdout_df, args.model, _build_boosting_settings(args)
    )
    _show(run.report("decision"))


def _split(spark: SparkSession, args: Namespace) -> None:
    """Write stratified train, test_1 and test_2 splits as CSV, with exact quotas per class."""
    labelled_df = read_labelled(spark, args.data, _resolve_features(spark, args))
    splits_df = exports.export_splits(labelled_df, args.output, args.seed)
    _show(splits_df.groupBy("split_name").count().orderBy("split_name"))


def _fit_scaler(spark: SparkSession, args: Namespace) -> None:
    """Fit and save scaler statistics, or merge new rows into the saved statistics."""
    store = ScalerStore(spark, args.scaler)
    labelled_df = read_labelled(spark, args.data, _resolve_features(spark, args))
    if args.merge:
        store.update(labelled_df, args.merge)
    else:
        store.fit(labelled_df)
    _show(store.read().orderBy("feature_no"))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files with any column order into a typed table and quarantine invalid lines."""
    CsvIngest(spark, args.output, _resolve_features(spark, args)).add(
        read_lines(spark, args.csv)
    )


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Score rows with a saved model and upsert the predictions by row id."""
    scaler = serving.open_scaler(spark, args.model)
    labelled_df = read_labelled(spark, args.data, scaler.features)
    scoring.score_table(labelled_df, scaler, args.model, args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each producer's feed rows to the raw topic in batches."""
    target = open_topic(spark, args.target)
    if args.progress:
        publishing.FeedPublisher(target, args.progress).run(args.data_dir)
    else:
        publishing.publish_feed(spark, args.data_dir, target)


def _standardise(spark: SparkSession, args: Namespace) -> None:
    """Fit, publish and standardise any Parquet table, with its numeric columns as features."""
    result = standardise_table(spark, args.table, args.label, args.ids, args.folder)
    print(f"Features: {', '.join(result.features)}")
    print(
        f"Left out: {', '.join(result.left_out)}; rows without a label: {result.n_unlabelled}"
    )


def _publish_csv(spark: SparkSession, args: Namespace) -> None:
    """Publish one producer's CSV rows to the raw topic in batches."""
    producer = publishing.CsvProducer(args.producer, args.csv, args.batch_size)
    publishing.publish_csv(
        [producer], open_topic(spark, args.target), _resolve_features(spark, args)
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Publish every CSV file that appears in a folder."""
    target = open_topic(spark, args.target)
    _run_streams(
        args,
        CsvFolderPublisher(
            args.csv, target, args.folder, _resolve_features(spark, args)
        ),
    )


def _scale(spark: SparkSession, args: Namespace) -> None:
    """Run stage 1: standardise the features of raw messages."""
    paths = args.training, args.source, args.target, args.folder
    stage = serving.scaling_stage(
        spark, *paths, _resolve_features(spark, args), **_get_stage_options(args)
    )
    _run_streams(args, stage)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Run stage 2: predict classes. The model may also be a table of trees, .onnx or .cbm."""
    paths = args.model, args.source, args.target, args.folder
    _run_streams(args, serving.scoring_stage(spark, *paths, **_get_stage_options(args)))


def _measure(spark: SparkSession, args: Namespace) -> None:
    """Run stage 3: update the accuracy series, class histogram and confusion matrix."""
    classes_df = spark.read.parquet(args.classes) if args.classes else None
    stage = serving.metrics_stage(
        spark, args.source, args.folder, classes_df, **_get_stage_options(args)
    )
    _run_streams(args, stage)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a topic's deduplicated messages in a table partitioned by day."""
    source = open_topic(spark, args.source)
    _run_streams(
        args, TopicArchive(source, args.folder, remember_for=args.remember_for)
    )


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain an additional summary of the result topic and show it on exit."""
    source = open_topic(spark, args.source)
    monitor = _MONITORS[args.summary](
        source, args.folder, remember_for=args.remember_for
    )
    _run_streams(args, monitor)
    _show(monitor.current())


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that have accumulated in a history or predictions table."""
    table = PartitionedTable(spark, args.table)
    print(
        f"Merged {len(table.compact())} parts. No longer in use:",
        *table.release(),
        sep="\n",
    )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Run all three stages. Without brokers, producers send to FOLDER/topics/raw_data."""
    stages = serving.all_stages(
        serving.open_scaler(spark, args.training, _resolve_features(spark, args)),
        serving.open_classifier(spark, args.model),
        build_default_class_table(spark),
        Topics.at(spark, f"{args.folder}/topics", args.servers, args.max_per_step),
        args.folder,
        **_get_stage_options(args),
    )
    _run_streams(args, *stages)


def _live(spark: SparkSession, args: Namespace) -> None:
    """Run the producers and all three stages until the feed is fully processed."""
    dashboard = serving.run_live_system(spark, args.data_dir, args.folder, args.servers)
    _show(dashboard.confusion.read().orderBy("y_true", "y_pred"))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay a saved model's holdout set; fail if streaming and offline results differ."""
    confusion_df = serving.replay_holdout(spark, args.model, args.folder)
    mismatches_df = confusion_df.filter("n_live != n_offline")
    if not mismatches_df.isEmpty():
        _show(mismatches_df)
        raise SystemExit("Live and offline results differ.")
    print("Live and offline results agree.")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _resolve_features(spark: SparkSession, args: Namespace) -> tuple[str, ...]:
    return header_features(spark, args.features_of) if args.features_of else FEATURES


def _build_boosting_settings(args: Namespace) -> BoostingSettings:
    return BoostingSettings(args.depth, args.rate, args.rounds, args.min_gain)


def _get_stage_options(args: Namespace) -> dict[str, object]:
    return {"strict": args.strict, "remember_for": args.remember_for}


def _run_streams(args: Namespace, *consumers: Consumer) -> None:
    if args.drain:
        for consumer in consumers:
            consumer.drain(args.max_per_step)
        return
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    run_until(stop_event, consumers, args.interval, args.max_per_step)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)
