"""Alarm aggregation over time and across the fleet: episodes, site consensus, incidents and maps.

The operators take labelled scores (see ``metrics``). A step raises an alarm if its maximum
probability exceeds the threshold. Rows with a null time step cannot be ordered and are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from skyproof.columns import LABEL, STEP_KEY
from skyproof.functions.clock import DAY, HOUR, round_down
from skyproof.operators.components import connected_components
from skyproof.operators.fleet import mapped, sited
from skyproof.operators.joins import broadcast_if_small
from skyproof.operators.metrics import DEFAULT_THRESHOLD
from skyproof.operators.runs import sessionize
from skyproof.operators.verdicts import labelled_steps
from skyproof.sources.storage import checkpoint

EPISODE_GAP_S = 5
NEIGHBOUR_DISTANCE_M = 200.0
QUORUM = 3

# Time bucket width, in seconds, for the range join between episodes.
_SLOT_S = 128
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def aggregate_alarm_steps(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row per step with its maximum ``proba``, its label and an ``alarms`` flag."""
    steps = labelled_steps(scores.filter(isnotnull("time_step")))
    return steps.withColumn("alarms", col("proba") > threshold)


def sessionize_alarms(
    scores: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    max_gap_s: int = EPISODE_GAP_S,
) -> DataFrame:
    """Group each receiver's alarms into episodes with gaps of at most ``max_gap_s`` seconds."""
    flagged = checkpoint(
        scores.filter((col("proba") > threshold) & isnotnull("time_step"))
        .groupBy(*STEP_KEY, when(col("prn") > 0, col("prn")).alias("prn"))
        .agg(F.max("proba").alias("proba"))
    )
    return (
        sessionize(flagged, ["receiver_id"], ["time_step", "prn"], max_gap_s, "episode")
        .groupBy("receiver_id", "episode")
        .agg(
            *_step_bounds("time_step", "time_step"),
            count_distinct("time_step").alias("n_alarm_steps"),
            F.max("proba").alias("peak_confidence"),
            count_distinct("prn").alias("n_satellites"),
        )
        .drop("episode")
    )


def compute_detection_delay(steps: DataFrame) -> DataFrame:
    """Return the alarm count and seconds to first alarm for each contiguous run of attack steps.

    ``steps`` is the output of ``aggregate_alarm_steps``.
    """
    attack_steps = checkpoint(steps.filter(col(LABEL) == 1))
    first_alarm = F.min(when(col("alarms"), col("time_step")))
    return (
        sessionize(attack_steps, ["receiver_id"], ["time_step"], 1, "attack")
        .groupBy("receiver_id", "attack")
        .agg(
            *_step_bounds("time_step", "time_step"),
            count_if("alarms").alias("n_alarm_steps"),
            (first_alarm - F.min("time_step")).alias("delay_s"),
        )
        .drop("attack")
    )


def compute_site_consensus(steps: DataFrame, receivers: DataFrame) -> DataFrame:
    """Return the consensus alarm status for each site and second.

    An attack is confirmed if at least ``QUORUM`` receivers report and two thirds or more alarm.
    """
    n_reporting = count("*")
    n_alarming = count_if("alarms")
    status = (
        when(n_alarming == 0, "clear")
        .when(n_reporting < QUORUM, "no_quorum")
        .when(3 * n_alarming >= 2 * n_reporting, "confirmed")
        .otherwise("local")
    )
    return (
        steps.join(sited(receivers), "receiver_id")
        .groupBy("site_id", "time_step")
        .agg(
            n_reporting.alias("n_reporting"),
            n_alarming.alias("n_alarming"),
            status.alias("status"),
        )
    )


def compute_receiver_disagreement(steps: DataFrame, receivers: DataFrame) -> DataFrame:
    """Compute how often each receiver at a site disagrees with two or more unanimous peers."""
    # Each receiver has one row per second, so partition size is bounded by the receivers per site.
    window = Window.partitionBy("site_id", "time_step")
    is_alarm = col("alarms")
    n_peers = col("peers")
    n_alarming_peers = col("alarming_peers")
    all_peers_clear = (n_peers >= QUORUM - 1) & (n_alarming_peers == 0)
    all_peers_alarm = (n_peers >= QUORUM - 1) & (n_alarming_peers == n_peers)
    count_exprs = {
        "n_steps": count("*"),
        "n_compared": count_if(all_peers_clear | all_peers_alarm),
        "n_lone_alarms": count_if(all_peers_clear & is_alarm),
        "n_lone_misses": count_if(all_peers_alarm & ~is_alarm),
    }
    receiver_counts = (
        steps.join(sited(receivers), "receiver_id")
        .withColumn("peers", count("*").over(window) - 1)
        .withColumn(
            "alarming_peers", count_if(is_alarm).over(window) - is_alarm.cast("int")
        )
        .groupBy("receiver_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    n_disagreements = col("n_lone_alarms") + col("n_lone_misses")
    return (
        sited(receivers)
        .join(receiver_counts, "receiver_id", "left")
        .fillna(0, list(count_exprs))
        .withColumn("dissent_rate", try_divide(n_disagreements, "n_compared"))
    )


def threat_map(steps: DataFrame, receivers: DataFrame) -> DataFrame:
    """Aggregate alarms by one-degree grid cell and hour, omitting receiver identifiers."""
    group_keys = ("cell_lat", "cell_lon", "hour_start")
    return (
        steps.groupBy(
            "receiver_id", round_down(col("time_step"), HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("steps"),
            count_if("alarms").alias("alarms"),
            F.max("proba").alias("proba"),
        )
        .join(mapped(receivers), "receiver_id")
        .groupBy(*group_keys)
        .agg(
            F.sum("steps").alias("n_steps"),
            F.sum("alarms").alias("n_alarm_steps"),
            count("*").alias("n_receivers"),
            count_if(col("alarms") > 0).alias("n_alarm_receivers"),
            F.max("proba").alias("peak_confidence"),
        )
    )


def estimate_satellite_exposure(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Estimate the receiver-seconds in which each satellite was tracked and flagged.

    Returns one row per satellite and day, plus a rollup row per satellite with a null day that
    merges the daily HyperLogLog sketches.
    """
    step_hash = xxhash64(*STEP_KEY)
    sketch_keys = {
        "n_steps": step_hash,
        "n_flagged_steps": when(col("proba") > threshold, step_hash),
    }
    daily_sketches = (
        scores.filter((col("prn") > 0) & isnotnull("time_step"))
        .groupBy("prn", round_down(col("time_step"), DAY).alias("day_start"))
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    return daily_sketches.groupingSets(
        [["prn", "day_start"], ["prn"]], "prn", "day_start"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_keys),
    )


def group_into_incidents(
    alarm_episodes: DataFrame, neighbour_pairs: DataFrame
) -> DataFrame:
    """Transitively group episodes that overlap in time at neighbouring receivers into incidents.

    When two episodes overlap, one is active as the other starts, and a receiver has at most one
    active episode. Each episode therefore needs only one edge per neighbour, to the episode that
    was active there at its start.
    """
    nodes = checkpoint(alarm_episodes).withColumn(
        "node", struct("start_step", "receiver_id")
    )
    first_slot, last_slot = (
        floor(col(name) / _SLOT_S) for name in ("start_step", "end_step")
    )
    episode_starts = nodes.join(
        broadcast_if_small(neighbour_pairs), "receiver_id"
    ).select(col("node").alias("a"), "neighbour_id", first_slot.alias("slot"))
    active_episodes = nodes.select(
        col("node").alias("b"),
        "end_step",
        col("receiver_id").alias("neighbour_id"),
        explode(sequence(first_slot, last_slot)).alias("slot"),
    )
    edges = episode_starts.join(active_episodes, ["neighbour_id", "slot"]).filter(
        col("a.start_step").between(col("b.start_step"), col("end_step"))
    )
    return (
        connected_components(nodes, edges)
        .groupBy("component")
        .agg(
            F.min("node")["receiver_id"].alias("first_receiver_id"),
            *_step_bounds("start_step", "end_step"),
            count("*").alias("n_episodes"),
            count_distinct("receiver_id").alias("n_receivers"),
            F.max("peak_confidence").alias("peak_confidence"),
        )
        .drop("component")
    )


def _step_bounds(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("start_step"), F.max(end_col).alias("end_step")]
