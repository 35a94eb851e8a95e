"""Command-line interface. See ``python -m skyproof --help``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from skyproof.models.bundle import Bundle, load_latest_bundle
from skyproof.operators.features import derive
from skyproof.operators.verdicts import verdict_distribution
from skyproof.plans.catalog import discover_jobs
from skyproof.plans.detection import jobs as detection
from skyproof.session import get_session
from skyproof.sources.csv_files import read_observations
from skyproof.sources.storage import workspace, write_table
from skyproof.sources.tables import read_table
from skyproof.streaming import alarms, readings
from skyproof.streaming.feed import read_feed

READING_STREAMS = {
    "ingest": readings.IngestJob,
    "track_features": readings.TrackFeaturesJob,
    "epoch_statistics": readings.EpochStatisticsJob,
    "verdicts": readings.VerdictsJob,
}
SCORE_STREAMS = {
    "confirmed_alarms": alarms.ConfirmedAlarmsJob,
    "threat_feed": alarms.ThreatFeedJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyproof").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="skyproof", description="Detect spoofed GNSS signals.")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    detect_cmd = add_command(
        "detect",
        _detect,
        input="folder with the CSV inputs",
        output="folder; a rerun resumes",
    )
    for option, name in zip(
        ("train", "test", "template"), detection.INPUT_NAMES, strict=True
    ):
        detect_cmd.add_argument(
            f"--{option}", default=name, help="its name there; default: %(default)s"
        )
    features_cmd = add_command(
        "features",
        _write_features,
        train="labelled CSV",
        test="unlabelled CSV",
        output="new folder",
    )
    features_cmd.add_argument(
        "--csv", action="store_true", help="write headed CSV, not Parquet"
    )
    add_command("train", _train, features="output of 'features'", output="new folder")
    add_command(
        "predict",
        _predict,
        bundle="saved detector",
        readings="CSV to give verdicts on",
        template="CSV of the steps that want one",
        output="new folder",
    )

    add_command("list", _list_jobs)
    run_cmd = add_command("run", _run_batch_job, data="folder with the input tables")
    run_cmd.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="one of 'skyproof list'"
    )
    run_cmd.add_argument(
        "--output", help="folder for what the job itself stores, if it does"
    )
    run_cmd.add_argument(
        "--result", help="new folder for the result as Parquet; default: show it"
    )

    stream_cmd = add_command(
        "stream",
        _run_streaming_job,
        feed="folder in which Parquet files arrive",
        output="folder of the job",
    )
    stream_cmd.add_argument("job", choices=[*READING_STREAMS, *SCORE_STREAMS])
    stream_cmd.add_argument(
        "--data", help="folder with the receivers or the released detectors"
    )
    stream_cmd.add_argument(
        "--bundle", help="saved bundle for verdicts; default: newest in --data"
    )
    stream_cmd.add_argument(
        "--catch-up", action="store_true", help="stop at the end of the feed"
    )
    return parser


def _list_jobs(_: Namespace) -> None:
    """List the batch jobs."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_batch_job(options: Namespace) -> None:
    """Run one batch job on a data folder."""
    job = discover_jobs()[options.job]
    if options.output and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} stores nothing itself; use --result to keep its result"
        )
    result_df = job(get_session(), options.data, *filter(None, [options.output]))
    if options.result:
        write_table(result_df, options.result)
    else:
        result_df.show()


def _detect(options: Namespace) -> None:
    """Train on labelled CSV readings, and fill in a verdict template for new ones."""
    verdicts_df = detection.detect(
        get_session(),
        options.input,
        options.output,
        input_names=(options.train, options.test, options.template),
    )
    verdict_distribution(verdicts_df).show()


def _write_features(options: Namespace) -> None:
    """Write the feature tables of labelled and of new CSV readings."""
    paths = (options.train, options.test, options.output)
    detection.build_features(get_session(), *paths, options.csv)


def _train(options: Namespace) -> None:
    """Train a detector on stored features, and write its bundle and reports."""
    detection.train_on_features(get_session(), options.features, options.output)


@workspace()
def _predict(options: Namespace) -> None:
    """Fill in a verdict template for CSV readings, with a saved detector."""
    spark = get_session()
    features_df = derive(read_observations(spark, options.readings))
    detection.predict(
        Bundle.load(spark, options.bundle),
        features_df,
        options.template,
        options.output,
    )


def _run_streaming_job(options: Namespace) -> None:
    """Run one streaming job on a feed."""
    is_verdicts = options.job == "verdicts"
    if not options.data and (
        options.job in SCORE_STREAMS or (is_verdicts and not options.bundle)
    ):
        raise SystemExit(f"{options.job} needs --data")
    spark = get_session()
    if options.job in SCORE_STREAMS:
        feed = read_feed(spark, options.feed, "score_archive")
        receivers = read_table(spark, options.data, "receivers")
        job = SCORE_STREAMS[options.job](feed, options.output, receivers)
    elif is_verdicts:
        bundle = options.bundle and Bundle.load(spark, options.bundle)
        feed = read_feed(spark, options.feed, "test_obs")
        job = readings.VerdictsJob(
            feed, options.output, bundle or load_latest_bundle(spark, options.data)
        )
    else:
        feed = read_feed(spark, options.feed, "test_obs")
        job = READING_STREAMS[options.job](feed, options.output)
    if options.catch_up:
        job.catch_up()
    else:
        job.start()
        spark.streams.awaitAnyTermination()
