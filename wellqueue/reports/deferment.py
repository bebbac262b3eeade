"""Gas deferment reports. ``history`` is always the output of `facts.production.build_deferment_history`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    every,
    explode,
    expr,
    grouping,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from wellqueue.alerts.context import COPIES
from wellqueue.alerts.families import filter_deferring_wells
from wellqueue.alerts.rules import DEFAULT_RULES, IN_PROGRESS, DefermentRule
from wellqueue.facts.codings import STATUS, with_effective_status
from wellqueue.facts.production import (
    LOAD_ORDER,
    WELL_DAY_KEYS,
    get_well_baselines,
    get_valid_gas_loads,
)
from wellqueue.facts.wells import (
    get_well_groups,
    get_well_api_mapping,
    get_well_locations,
)
from wellqueue.functions.ladders import band_level
from wellqueue.functions.measures import total
from wellqueue.functions.times import day_of, hours_between
from wellqueue.operators.calendar_windows import consecutive_run_id
from wellqueue.operators.copies import expand_copies
from wellqueue.operators.latest import aggregate_sorted
from wellqueue.operators.ranking import rank_quantile, running_totals
from wellqueue.scratch import materialize


def deferment_ranking(counted_context: DataFrame) -> DataFrame:
    """Compute the exact rank and quantile of yesterday's deferring wells, in ascending order of loss."""
    losses = (
        filter_deferring_wells(counted_context)
        .groupBy("corp_id", "api", "deferment")
        .agg(F.sum(COPIES).alias(COPIES))
    )
    ranked = rank_quantile(materialize(losses), "deferment", weight=COPIES)
    cumulative = running_totals(
        ranked, [asc_nulls_last("deferment"), "corp_id", "api"], {"rows": col(COPIES)}
    )
    return expand_copies(cumulative, COPIES).selectExpr(
        f"running_rows - {COPIES} + copy_number AS sort_position",
        "corp_id",
        "api",
        "deferment",
        "mean_rank",
        "population",
        "quantile",
    )


def deferment_episodes(history: DataFrame) -> DataFrame:
    """Group consecutive deferring days into episodes, with total loss and whether the well recovered the next day."""
    well_window = Window.partitionBy("corp_id").orderBy("production_date")
    recovery_date = lead(when(~col("defers"), col("production_date"))).over(well_window)
    return (
        history.filter("defers IS NOT NULL")
        .withColumn("recovers", recovery_date == date_add("production_date", 1))
        .filter("defers")
        .withColumn("spell", consecutive_run_id(["corp_id"], "production_date"))
        .groupBy("corp_id", "spell")
        .agg(
            F.min("production_date").alias("first_day"),
            F.max("production_date").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum("loss").alias("lost_gas"),
            F.max("loss").alias("worst_day_loss"),
            (count_if("recovers") > 0).alias("recovered"),
        )
        .drop("spell")
    )


def deferment_by_cause(
    history: DataFrame,
    wells: DataFrame,
    codings: DataFrame,
    well_days: int | None = None,
) -> DataFrame:
    """Aggregate monthly lost gas by the status and action in effect on the day of the loss."""
    coded_losses = with_effective_status(
        history.filter("defers").select(*WELL_DAY_KEYS, "loss"),
        wells,
        codings,
        well_days,
    )
    return coded_losses.groupBy(
        trunc("production_date", "month").alias("month_start"), *STATUS
    ).agg(
        count("*").alias("well_days"),
        count_distinct("corp_id").alias("well_count"),
        total("loss").alias("lost_gas"),
    )


def deferment_rollup(history: DataFrame, wells: DataFrame) -> DataFrame:
    """Roll up monthly produced and lost gas to route, area and field level."""
    well_months = (
        history.filter("gas IS NOT NULL")
        .groupBy("corp_id", trunc("production_date", "month").alias("month_start"))
        .agg(
            count("*").alias("well_days"),
            count_if("defers").alias("deferring_days"),
            F.sum("gas").alias("produced_gas"),
            total("loss").alias("lost_gas"),
        )
    )
    measure_cols = well_months.columns[2:]
    grouping_sets = [
        ["month_start", "area", "route"],
        ["month_start", "area"],
        ["month_start"],
    ]
    grain = (
        when(grouping("area") == 1, "field")
        .when(grouping("route") == 1, "area")
        .otherwise("route")
    )
    return (
        well_months.join(get_well_locations(wells, "area", "route"), "corp_id", "left")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.alias("grain"),
            count("*").alias("well_count"),
            *(F.sum(name).alias(name) for name in measure_cols),
        )
        .select("month_start", "grain", "area", "route", "well_count", *measure_cols)
    )


def deferment_pareto(history: DataFrame) -> DataFrame:
    """Rank wells by total lost gas, largest first, with their cumulative share of the field's loss."""
    well_losses = (
        history.filter("defers")
        .groupBy("corp_id")
        .agg(
            count("*").alias("deferring_days"),
            F.round(F.sum("loss"), 2).alias("lost_gas"),
        )
        .filter("lost_gas > 0")
    )
    measures = {"wells": lit(1), "gas": col("lost_gas")}
    return running_totals(
        materialize(well_losses), [desc("lost_gas"), "corp_id"], measures
    ).selectExpr(
        *well_losses.columns,
        "running_wells AS loss_rank",
        "least(running_gas / total_gas, 1.0) AS cumulative_share",
    )


def deferment_level_history(
    history: DataFrame, rule: DefermentRule = DEFAULT_RULES.deferment
) -> DataFrame:
    """Backtest the quartile rule on every day of the history and count each well's days at each priority level."""
    losses = materialize(history.filter("defers").select(*WELL_DAY_KEYS, "loss"))
    ranked = rank_quantile(losses, "loss", ["production_date"])
    classified = ranked.withColumn("level", band_level(col("quantile"), rule.bands))
    level = col("level")
    top_level = rule.bands[0].level
    return classified.groupBy("corp_id").agg(
        *(
            count_if(level == band.level).alias(f"level_{band.level}_days")
            for band in rule.bands
        ),
        count_if(level.isNull()).alias("ungraded_days"),
        F.max(when(level == top_level, col("production_date"))).alias(
            f"last_level_{top_level}_day"
        ),
    )


def facility_outages(history: DataFrame, wells: DataFrame) -> DataFrame:
    """Find days on which all of a facility's wells (at least two) deferred, which suggests a common cause."""
    return (
        history.filter("defers IS NOT NULL")
        .join(get_well_groups(wells, "facility_id"), "corp_id")
        .groupBy("facility_id", "production_date")
        .agg(
            count("*").alias("well_count"),
            count_if(col("gas") <= 0).alias("stopped_wells"),
            total("loss").alias("lost_gas"),
            every("defers").alias("all_defer"),
        )
        .filter("all_defer AND well_count >= 2")
        .drop("all_defer")
    )


def deferment_responses(
    history: DataFrame, wells: DataFrame, codings: DataFrame, changes: DataFrame
) -> DataFrame:
    """Find the first coding and first work during or the day before each episode, flagging episodes with neither.

    Responses are pre-aggregated to the earliest per day and joined on well and day, which avoids joining
    each episode to the well's entire log.
    """
    coding_events = codings.select(
        "apinumber", day_of("choke_status_date").alias("day"), "choke_status_date"
    )
    work_events = changes.filter(col("work_order_status") == IN_PROGRESS)
    work_events = work_events.select(
        "apinumber", day_of("changed_at").alias("day"), "changed_at"
    )
    daily_responses = (
        coding_events.unionByName(work_events, allowMissingColumns=True)
        .groupBy("apinumber", "day")
        .agg(
            F.min("choke_status_date").alias("coded_at"),
            F.min("changed_at").alias("worked_at"),
        )
        .join(get_well_api_mapping(wells), "apinumber")
    )
    return (
        deferment_episodes(history)
        .withColumn("day", explode(sequence(date_sub("first_day", 1), "last_day")))
        .join(daily_responses, ["corp_id", "day"], "left")
        .groupBy("corp_id", "first_day", "last_day")
        .agg(
            F.max("lost_gas").alias("lost_gas"),
            F.min("coded_at").alias("first_coding_at"),
            F.min("worked_at").alias("first_work_at"),
        )
        .withColumn(
            "unattended", expr("first_coding_at IS NULL AND first_work_at IS NULL")
        )
    )


def restatement_impact(daily_gas: DataFrame, clean_averages: DataFrame) -> DataFrame:
    """Find well-days whose deferment status differs between the first and final load."""
    load = struct(*LOAD_ORDER, "gas")
    agg_exprs = (
        F.min(load).alias("first"),
        F.max(load).alias("final"),
        count("*").alias("loads"),
    )
    restated = aggregate_sorted(
        get_valid_gas_loads(daily_gas).distinct(), WELL_DAY_KEYS, *agg_exprs
    ).filter("loads > 1")
    first_defers, final_defers = (
        expr(f"({load_col}.gas < bound) IS TRUE") for load_col in ("first", "final")
    )
    reversals = restated.join(get_well_baselines(clean_averages), "corp_id").filter(
        first_defers != final_defers
    )
    return reversals.select(
        *WELL_DAY_KEYS,
        col("first.gas").alias("first_gas"),
        col("final.gas").alias("final_gas"),
        when(first_defers, "false_alarm").otherwise("missed").alias("outcome"),
        "loads",
        hours_between(col("first.loaded_at"), col("final.loaded_at")).alias(
            "hours_to_final"
        ),
    )
