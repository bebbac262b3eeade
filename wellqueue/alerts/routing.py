"""Route alerts to teams and suppress alerts for wells awaiting abandonment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wellqueue.alerts.rules import AWAITING_ABANDONMENT, DEFAULT_ROUTING, TeamRule
from wellqueue.functions.ladders import first_match
from wellqueue.functions.text import action_contains


def matches_team_keywords(rule: TeamRule) -> Column:
    """Return a predicate for rows whose action contains any of the rule's keywords."""
    return action_contains(col("choke_status_action"), *rule.keywords)


def team_for_action(routing: Sequence[TeamRule] = DEFAULT_ROUTING) -> Column:
    """Return the team based on action keywords alone, or null if none match."""
    return first_match(
        (matches_team_keywords(rule), rule.team) for rule in routing if rule.keywords
    ).cast("string")


def route_to_teams(
    alerts_df: DataFrame, routing: Sequence[TeamRule] = DEFAULT_ROUTING
) -> DataFrame:
    """Add a ``grouper`` column with the team of the first matching rule, or null if no rule matches."""
    label = col("priority")
    team = first_match(
        (label.isin(*rule.labels) | matches_team_keywords(rule), rule.team)
        for rule in routing
    )
    return alerts_df.withColumn("grouper", team.cast("string"))


def is_abandoned(action: str = AWAITING_ABANDONMENT) -> Column:
    """Return a null-safe predicate for wells whose action marks them for plugging and abandonment."""
    return col("choke_status_action").eqNullSafe(action)


def exclude_abandonment(
    alerts_df: DataFrame, action: str = AWAITING_ABANDONMENT
) -> DataFrame:
    """Drop alerts for wells awaiting abandonment, regardless of priority level."""
    return alerts_df.filter(~is_abandoned(action))
