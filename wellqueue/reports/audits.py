"""Audits of the records the daily job silently excludes, and sensitivity analysis of its rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from wellqueue.alerts.families import build_flood_records, is_shut_in
from wellqueue.alerts.routing import (
    is_abandoned,
    matches_team_keywords,
    team_for_action,
)
from wellqueue.alerts.rules import DEFAULT_RULES, Rules
from wellqueue.functions.text import api10
from wellqueue.operators.components import with_component
from wellqueue.operators.joins import skew_safe_lookup, union_all
from wellqueue.plans.priorities import FieldState, compute_available_priorities
from wellqueue.scratch import materialize

# The column that identifies a well in each source.
WELL_KEY_COLUMNS = {
    "clean_averages": "corp_id",
    "daily_gas": "corp_id",
    "battery_readings": "corp_id",
    "comms_readings": "corp_id",
    "well_codings": "apinumber",
    "work_order_changes": "apinumber",
    "site_inspections": "apinumber",
    "flood_forecasts": "api",
}

# Candidate thresholds: days since inspection, percent of successful polls, volts.
SWEEP_THRESHOLDS = {
    "inspection": (30, 45, 60, 75, 90, 120),
    "comms": (40, 50, 60, 75, 85, 95),
    "battery": (10, 10.5, 11, 11.5, 12),
}


def suppressed_alerts(state: FieldState, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return alerts suppressed because the well is pending abandonment or already shut in for weather."""
    alerts = compute_available_priorities(state, rules).alerts
    suppressed = {"abandonment": alerts.filter(is_abandoned(rules.abandonment_action))}
    if "floods" in state.snapshots:
        shut_in = state.context.filter(is_shut_in(rules.flood))
        suppressed["weather"] = build_flood_records(
            shut_in, state.snapshots["floods"], rules.flood
        )
    output_columns = (
        "corp_id",
        "well_name",
        "area",
        "priority",
        "priority_level",
        "description",
    )
    return union_all(
        df.select(lit(reason).alias("reason"), *output_columns)
        for reason, df in suppressed.items()
    )


def context_dropouts(
    registry: DataFrame,
    coding: DataFrame,
    production: DataFrame,
    baselines: DataFrame,
    floods: DataFrame,
) -> DataFrame:
    """Return registered wells that get no alerts because they are missing from a source, with a flood risk flag."""

    wells = registry.select("corp_id", api10("api").alias("api")).distinct()
    for source, join_key, flag in (
        (coding.withColumnRenamed("apinumber", "api"), "api", "coded"),
        (production, "corp_id", "metered"),
        (floods, "api", "threatened"),
        (baselines, "corp_id", "modelled"),
    ):
        # The join keys alternate, so each join gets its own shuffle in which a hot key can be split.
        wells = skew_safe_lookup(
            wells,
            source.select(join_key).distinct().withColumn(flag, lit(True)),
            [join_key],
        )
    return wells.selectExpr(
        "corp_id",
        "api",
        "coded IS NULL AS lacks_coding",
        "metered IS NULL AS lacks_production",
        "modelled IS NULL AS lacks_baseline",
        "threatened IS NOT NULL AS flood_listed",
    ).filter("lacks_coding OR lacks_production OR lacks_baseline")


def orphan_source_keys(wells: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return source well keys missing from the registry, flagging those that match when truncated to ten characters."""

    def count_rows_by_key(name: str) -> DataFrame:
        column = WELL_KEY_COLUMNS[name]
        key = api10(column) if column == "api" else col(column)
        counts = (
            sources[name]
            .groupBy(key.alias("well_key"))
            .agg(count("*").alias("row_count"))
        )
        return counts.withColumns(
            {"table_name": lit(name), "is_api": lit(column != "corp_id")}
        )

    registered_keys = (
        wells.withColumn("api", api10("api"))
        .selectExpr("stack(2, false, corp_id, true, api) AS (is_api, well_key)")
        .distinct()
    )
    registered_apis = registered_keys.filter("is_api").selectExpr(
        "is_api", "well_key AS cut_key", "true AS matches_when_cut"
    )
    return (
        union_all(map(count_rows_by_key, sources))
        .join(registered_keys, ["is_api", "well_key"], "anti")
        .withColumn("cut_key", api10("well_key"))
        .join(registered_apis, ["is_api", "cut_key"], "left")
        .selectExpr(
            "table_name",
            "well_key",
            "row_count",
            "matches_when_cut IS TRUE AS matches_when_cut",
        )
    )


def action_routing_audit(codings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report how each distinct action text is routed, to identify those that match multiple teams or none."""
    matched_team_count = sum(
        (
            matches_team_keywords(rule).cast("int")
            for rule in rules.routing
            if rule.keywords
        ),
        lit(0),
    )
    action_counts = codings.groupBy("choke_status_action").agg(
        count_distinct("coding_id").alias("codings"),
        count_distinct("apinumber").alias("well_count"),
    )
    return action_counts.select(
        "choke_status_action",
        team_for_action(rules.routing).alias("team"),
        matched_team_count.alias("teams_named"),
        is_abandoned(rules.abandonment_action).alias("abandoned"),
        "codings",
        "well_count",
    )


def rule_threshold_sweep(
    context: DataFrame,
    inspection_ages: DataFrame,
    battery: DataFrame,
    comms: DataFrame,
    thresholds: Mapping[str, Sequence[float]] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Count the wells that each candidate threshold would flag, in a single pass over each well's worst values."""
    wells = context.select(
        "corp_id", col("api").alias("apinumber"), lit(True).alias("in_context")
    )
    metrics = union_all(
        [wells.join(inspection_ages, "apinumber", "left"), battery, comms]
    )
    worst_metrics = metrics.groupBy("corp_id").agg(
        bool_or("in_context").alias("in_context"),
        F.max("days_since_inspection").alias("inspection"),
        F.min("percent_successful_comms").alias("comms"),
        F.min("battery_voltage").alias("battery"),
    )
    flagged_counts = [
        struct(
            lit(rule).alias("rule_name"),
            lit(float(threshold)).alias("threshold"),
            count_if(
                col(rule) > threshold
                if rule == "inspection"
                else col(rule) <= threshold
            ).alias("well_count"),
        )
        for rule, candidates in thresholds.items()
        for threshold in candidates
    ]
    return (
        worst_metrics.filter("in_context")
        .agg(array(*flagged_counts).alias("outcomes"))
        .select(inline("outcomes"))
    )


def well_identity_groups(wells: DataFrame) -> DataFrame:
    """Group corporate ids that are transitively linked by shared API numbers and so receive each other's alerts."""
    id_api_pairs = materialize(
        wells.filter("corp_id IS NOT NULL")
        .groupBy("corp_id", api10("api").alias("api"))
        .count()
    )
    # Link each id to the smallest id with the same API number, which connects them without generating all pairs.
    min_ids = (
        id_api_pairs.filter("api IS NOT NULL")
        .groupBy("api")
        .agg(F.min("corp_id").alias("owner"))
    )
    components = with_component(
        id_api_pairs,
        "corp_id",
        skew_safe_lookup(id_api_pairs, min_ids, ["api"]).select("corp_id", "owner"),
    )
    sizes = components.groupBy("component").agg(
        count_distinct("corp_id").alias("group_wells"),
        count_distinct("api").alias("group_apis"),
        F.sum("count").alias("group_rows"),
    )
    members = components.select("corp_id", "component").distinct()
    return skew_safe_lookup(members, sizes, ["component"]).selectExpr(
        "corp_id", "component AS group_id", *sizes.columns[1:]
    )
