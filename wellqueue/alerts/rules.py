"""Thresholds, labels, messages and routing keywords for the daily job. Priority level 1 is the most urgent."""

from dataclasses import dataclass, replace
from math import inf

from wellqueue.functions.ladders import LEAST_URGENT_LEVEL, Band

# Status and action values from the source systems. Comparisons require an exact match.
PRODUCING = "Producing"
DOWN_FOR_WEATHER = "Down - Weather"
AWAITING_ABANDONMENT = "TA - P&A Candidate"
IN_PROGRESS = "In Progress"
CLOSED = "Closed"
UNFINISHED_STATUSES = ("New", IN_PROGRESS, "On Hold")

ALL_FAMILIES = (
    "deferment",
    "work_order",
    "flood",
    "cumulative_deferment",
    "inspection",
    "rtu",
)


@dataclass(frozen=True)
class DefermentRule:
    """Alert rule for wells that under-produced yesterday, graded by deferment quantile among those wells."""

    label: str = "Deferment"
    assignee: str | None = None
    bands: tuple[Band, ...] = (
        Band(0.25, 2, "Top 25% deferring wells:"),
        Band(0.5, 3, "Top 25%-50% wells deferring:"),
        Band(0.75, 4, "Top 50%-75% wells deferring:"),
        Band(inf, 5, "Bottom 25% wells deferring:"),
    )
    message: str = (
        "{band} Yesterday well produced {gas} MCFE, and deferred {deferment} MCFE."
    )


@dataclass(frozen=True)
class WorkOrderRule:
    """Alert rule for recent in-progress work orders. Alerts use the order's level and go to its requester."""

    label: str = "Work Management"
    lookback_days: int = 7
    default_level: int = LEAST_URGENT_LEVEL


@dataclass(frozen=True)
class FloodRule:
    """Alert rule for at-risk wells that are not yet shut in, graded by hours until flooding."""

    label: str = "Flood Alert"
    assignee: str | None = "site_manager"
    shut_in_type: str = DOWN_FOR_WEATHER
    bands: tuple[Band, ...] = (
        Band(
            24,
            1,
            "Well is already flooding or is predicted to flood within the next 24 hours.",
        ),
        Band(48, 2, "Well is predicted to flood between 1 to 2 days."),
        Band(72, 3, "Well is predicted to flood between 2 and 3 days."),
        Band(96, 4, "Well is predicted to flood between 3 and 4 days."),
        Band(inf, 5, "Well is predicted to flood between 4 and 5 days."),
    )
    message: str = (
        "{band} Affected flood height of the site is {height} ft. Next predicted flood date is {date}."
    )


@dataclass(frozen=True)
class CumulativeDefermentRule:
    """Alert rule for sustained under-production, graded by gas lost. Volumes above the last band get a null level."""

    label: str = "Cumulative Deferment"
    assignee: str | None = None
    longer_than_days: int = 5
    min_volume: float = 1000
    bands: tuple[Band, ...] = (
        Band(2000, 5),
        Band(3000, 4),
        Band(4000, 3),
        Band(5000, 2),
    )
    message: str = (
        "Well has a cumulative deferment of {volume} MCFE, and has been deferring for {days} days."
    )


@dataclass(frozen=True)
class InspectionRule:
    """Alert rule for overdue site inspections, graded by days since the last inspection."""

    label: str = "Site Inspection"
    assignee: str | None = None
    interval_days: int = 60
    bands: tuple[Band, ...] = (Band(75, 5), Band(90, 4), Band(inf, 3))
    message: str = (
        "Site Inspection Due: Last recorded site inspection was {days} days ago."
    )


@dataclass(frozen=True)
class RtuRule:
    """Alert rule for remote terminal units with a low battery or comms success rate. All thresholds are inclusive.

    The level for weak or poor comms takes precedence over the level for a low battery.
    """

    label: str = "Automation-RTU Issue"
    assignee: str | None = None
    low_volts: float = 11
    failed_comms: float = 50
    weak_comms: float = 60
    poor_comms: float = 75
    failed_level: int = 3
    weak_level: int = 4
    poor_level: int = 5
    message: str = (
        "RTU Comms Issue Detected: Percent successful comms in the past hour is {comms}%, "
        "and current battery voltage is {volts}."
    )


@dataclass(frozen=True)
class TeamRule:
    """Routes an alert to ``team`` if it has one of ``labels`` or its well's action contains one of ``keywords``."""

    team: str
    labels: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()


# The first matching rule applies. No family is labelled "Automation" by default, so RTU alerts are routed by the
# well's action unless a rule lists their label.
DEFAULT_ROUTING = (
    TeamRule("Operations", labels=("Site Inspection",)),
    TeamRule("Site Manager", labels=("Flood Alert",)),
    TeamRule("Automation", labels=("Automation",)),
    TeamRule("Construction", keywords=("Construction",)),
    TeamRule(
        "Operations",
        keywords=(
            "Optimization",
            "Work Complete",
            "Midstream",
            "Natural Decline",
            "Maintenance",
            "No Action",
            "Operations",
        ),
    ),
    TeamRule("Engineering", keywords=("Engineering",)),
)


@dataclass(frozen=True)
class Rules:
    """Configuration for the daily job. Cumulative deferment is disabled unless listed in ``families``."""

    families: tuple[str, ...] = (
        "deferment",
        "work_order",
        "flood",
        "inspection",
        "rtu",
    )
    deferment: DefermentRule = DefermentRule()
    work_order: WorkOrderRule = WorkOrderRule()
    flood: FloodRule = FloodRule()
    cumulative_deferment: CumulativeDefermentRule = CumulativeDefermentRule()
    inspection: InspectionRule = InspectionRule()
    rtu: RtuRule = RtuRule()
    routing: tuple[TeamRule, ...] = DEFAULT_ROUTING
    abandonment_action: str = AWAITING_ABANDONMENT

    def __post_init__(self) -> None:
        unknown = set(self.families) - set(ALL_FAMILIES)
        if unknown:
            raise ValueError(
                f"unknown alert families {sorted(unknown)}; choose from {ALL_FAMILIES}"
            )

    def assigning(self, family: str, assignee: str | None) -> "Rules":
        """Return a copy of these rules with the given family's alerts assigned to ``assignee``."""
        return replace(
            self, **{family: replace(getattr(self, family), assignee=assignee)}
        )


DEFAULT_RULES = Rules()
