"""Verdicts and alarms derived from the score archive, over time and across the fleet."""

from pyspark.sql import DataFrame, SparkSession

from skyproof.columns import LABEL, STEP_KEY
from skyproof.incremental.verdicts import VerdictTable
from skyproof.operators import alarms, fleet, verdicts
from skyproof.plans.inputs import archived_scores, resolve_output_folder
from skyproof.sources.storage import write_table
from skyproof.sources.tables import read_table


def step_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one verdict per receiver and time step: spoofed if any channel is flagged."""
    verdicts_df = verdicts.step_verdicts(archived_scores(spark, data_dir))
    return verdicts_df.select(*STEP_KEY, LABEL, "confidence")


def upsert_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily score batches into a verdict table, retaining each step's first report."""
    table = VerdictTable(
        spark, resolve_output_folder(spark, output_dir, "verdict-table")
    )
    table.catch_up(archived_scores(spark, data_dir), "received_at")
    return table.read()


def template_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested verdicts with no readings, and recorded steps missing from the template."""
    template_df = read_table(spark, data_dir, "verdict_template")
    return verdicts.template_coverage(
        template_df, read_table(spark, data_dir, "test_obs")
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each receiver's alarms into episodes with a start, end and affected satellites."""
    return alarms.sessionize_alarms(archived_scores(spark, data_dir))


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each labelled attack raised an alarm, and the delay from its onset."""
    return alarms.compute_detection_delay(_load_alarm_steps(spark, data_dir))


def site_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirm an attack only when a site's receivers agree, to rule out local interference."""
    return alarms.compute_site_consensus(
        _load_alarm_steps(spark, data_dir), read_table(spark, data_dir, "receivers")
    )


def receiver_dissent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find faulty or compromised receivers by how often they disagree with others at their site."""
    receivers_df = read_table(spark, data_dir, "receivers")
    return alarms.compute_receiver_disagreement(
        _load_alarm_steps(spark, data_dir), receivers_df
    )


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the episodes of neighbouring receivers into incidents, to report each attack once."""
    neighbours_df = fleet.neighbours(read_table(spark, data_dir, "receivers"))
    return alarms.group_into_incidents(alarm_episodes(spark, data_dir), neighbours_df)


def threat_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an anonymised hourly map of spoofing activity to share with other operators."""
    cells_df = alarms.threat_map(
        _load_alarm_steps(spark, data_dir), read_table(spark, data_dir, "receivers")
    )
    return write_table(cells_df, resolve_output_folder(spark, output_dir, "threat-map"))


def satellite_exposure_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each satellite was tracked and flagged, to show which ones are spoofed."""
    return alarms.estimate_satellite_exposure(archived_scores(spark, data_dir))


def _load_alarm_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return alarms.aggregate_alarm_steps(archived_scores(spark, data_dir))
