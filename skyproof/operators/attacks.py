"""Reports on attacks confirmed by consensus among a site's receivers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from skyproof.columns import STEP_KEY
from skyproof.operators import alarms, signals
from skyproof.operators.fleet import sited
from skyproof.operators.joins import broadcast_if_small, join_lookup
from skyproof.operators.runs import sessionize
from skyproof.sources.storage import checkpoint


def find_confirmed_attacks(
    scored: DataFrame, receivers: DataFrame, baselines: DataFrame, iono_maps: DataFrame
) -> DataFrame:
    """Sessionize each site's confirmed seconds and return one row per attack.

    ``scored`` holds readings scored by a model bundle. Each attack is summarized from the site's
    flagged readings in those seconds: their receivers and satellites, peak confidence, signal
    strength deviation from each receiver's baseline, and the code delay of their steps in excess
    of the ionospheric delay. Only steps in confirmed attacks are compared with the baselines and
    ionosphere maps.
    """
    input_cols = (
        "row_id",
        *STEP_KEY,
        "prn",
        "cn0",
        "ec",
        "lc",
        "tcd",
        "final_proba",
        "flagged",
    )
    rows = checkpoint(scored.filter(isnotnull("time_step")).select(*input_cols))
    steps = checkpoint(
        rows.groupBy(*STEP_KEY).agg((F.max("flagged") == 1).alias("alarms"))
    )
    consensus = alarms.compute_site_consensus(steps, receivers)
    confirmed = checkpoint(
        consensus.filter(col("status") == "confirmed").select("site_id", "time_step")
    )
    sessionized = sessionize(
        confirmed, ["site_id"], ["time_step"], alarms.EPISODE_GAP_S, "attack"
    )

    step_key = struct(*STEP_KEY).alias("step")
    attack_steps = (
        steps.filter("alarms")
        .join(broadcast_if_small(sited(receivers)), "receiver_id")
        .join(sessionized, ["site_id", "time_step"])
        .select(step_key, "site_id", "attack")
    )
    attack_rows = checkpoint(
        join_lookup(
            rows.select("*", step_key), attack_steps, "step", spread_by="row_id"
        )
    )
    passthrough_cols = ("site_id", "attack", "time_step", "prn", "final_proba")
    flagged = attack_rows.filter(col("flagged") == 1)
    is_tracked = col("prn") > 0
    step_stats = (
        signals.compute_baseline_deviation(flagged, baselines, *passthrough_cols)
        .unionByName(
            flagged.filter(~is_tracked.eqNullSafe(True)).select(
                "receiver_id", *passthrough_cols
            ),
            allowMissingColumns=True,
        )
        .groupBy("site_id", "attack", *STEP_KEY)
        .agg(
            collect_set(when(is_tracked, col("prn"))).alias("satellites"),
            F.max("final_proba").alias("confidence"),
            F.sum("cn0_baseline_z").alias("z_sum"),
            count("cn0_baseline_z").alias("z_count"),
        )
        .join(
            signals.compute_ionosphere_excess(attack_rows, receivers, iono_maps),
            list(STEP_KEY),
            "left",
        )
    )

    # Exploding repeats each step per satellite. Use only its first row to avoid biasing the means.
    def mask_duplicates(name: str) -> Column:
        return when(zeroifnull("place") == 0, col(name))

    return (
        step_stats.select("*", posexplode_outer("satellites").alias("place", "prn"))
        .groupBy("site_id", "attack")
        .agg(
            F.min("time_step").alias("start_step"),
            F.max("time_step").alias("end_step"),
            count_distinct("time_step").alias("n_confirmed"),
            count_distinct("receiver_id").alias("n_receivers"),
            sort_array(collect_set("prn")).alias("satellites"),
            F.max("confidence").alias("peak_confidence"),
            try_divide(
                F.sum(mask_duplicates("z_sum")), F.sum(mask_duplicates("z_count"))
            ).alias("mean_cn0_baseline_z"),
            avg(mask_duplicates("excess_delay_m")).alias("mean_excess_delay_m"),
        )
        .drop("attack")
    )
