"""Source table schemas and schema enforcement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_add, unix_micros, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wellqueue.functions.measures import to_measure
from wellqueue.functions.times import EPOCH, timestamp_lit, production_date

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class SourceError(Exception):
    """Raised when a source cannot be read or does not match its declared schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw tables of a gas field. Those whose first column is a numeric id are logs, where rows sharing an id are duplicates.
TABLE_SCHEMAS = {
    "wells": build_schema(
        corp_id=TEXT,
        api=TEXT,
        well_name=TEXT,
        facility_id=TEXT,
        area=TEXT,
        route=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    "clean_averages": build_schema(
        corp_id=TEXT, clean_avg_gas=DOUBLE, clean_avg_lower_bound_gas=DOUBLE
    ),
    "daily_gas": build_schema(
        snapshot_id=LONG,
        corp_id=TEXT,
        production_date_utc=DATE,
        wellhead_extrapolated_24_hr_gas=DOUBLE,
        loaded_at=TIMESTAMP,
    ),
    "well_codings": build_schema(
        coding_id=LONG,
        apinumber=TEXT,
        choke_status_created_by=TEXT,
        choke_status_date=TIMESTAMP,
        choke_status_type=TEXT,
        choke_status_action=TEXT,
        choke_status_comments=TEXT,
    ),
    "work_order_changes": build_schema(
        change_id=LONG,
        work_order_id=LONG,
        apinumber=TEXT,
        route=TEXT,
        work_order_description=TEXT,
        work_order_priority_level=INT,
        work_order_requester=TEXT,
        work_order_status=TEXT,
        created_date=DATE,
        changed_at=TIMESTAMP,
    ),
    "flood_forecasts": build_schema(
        forecast_id=LONG,
        api=TEXT,
        well_name=TEXT,
        hours_until_flood=DOUBLE,
        affected_flood_height=DOUBLE,
        earliest_predicted_flood_date=DATE,
        issued_at=TIMESTAMP,
    ),
    "site_inspections": build_schema(
        inspection_id=LONG, apinumber=TEXT, inspection_date=DATE, inspector=TEXT
    ),
    "battery_readings": build_schema(
        reading_id=LONG,
        corp_id=TEXT,
        meter=TEXT,
        reading_ts=TIMESTAMP,
        battery_voltage=TEXT,
        received_at=TIMESTAMP,
    ),
    "comms_readings": build_schema(
        reading_id=LONG,
        corp_id=TEXT,
        meter=TEXT,
        reading_ts=TIMESTAMP,
        percent_successful_comms=TEXT,
        received_at=TIMESTAMP,
    ),
}

# Crew tables, used only by dispatch planning and alert follow-up.
CREW_TABLE_SCHEMAS = {
    "crews": build_schema(
        crew_id=LONG,
        area=TEXT,
        team=TEXT,
        depot_id=LONG,
        depot_latitude=DOUBLE,
        depot_longitude=DOUBLE,
        shift_start_minute=INT,
        shift_minutes=INT,
    ),
    "alert_visits": build_schema(
        visit_id=LONG,
        corp_id=TEXT,
        crew_id=LONG,
        priority=TEXT,
        arrived_at=TIMESTAMP,
        left_at=TIMESTAMP,
    ),
}
ALL_TABLE_SCHEMAS = TABLE_SCHEMAS | CREW_TABLE_SCHEMAS

# Columns the daily rules require from each source when it is provided as a snapshot as of run time.
SNAPSHOT_SCHEMAS = {
    "registry": TABLE_SCHEMAS["wells"],
    "coding": build_schema(
        apinumber=TEXT,
        choke_status_created_by=TEXT,
        choke_status_date=TIMESTAMP,
        choke_status_type=TEXT,
        choke_status_action=TEXT,
        choke_status_comments=TEXT,
    ),
    "production": build_schema(
        corp_id=TEXT, production_date=DATE, gas_production=DOUBLE
    ),
    "baselines": TABLE_SCHEMAS["clean_averages"],
    "work_orders": build_schema(
        apinumber=TEXT,
        route=TEXT,
        work_order_description=TEXT,
        work_order_priority_level=INT,
        work_order_requester=TEXT,
    ),
    "floods": build_schema(
        api=TEXT,
        hours_until_flood=DOUBLE,
        affected_flood_height=DOUBLE,
        earliest_predicted_flood_date=DATE,
    ),
    "streaks": build_schema(
        corp_id=TEXT, consecutive_days=INT, cumulative_deferment=DOUBLE
    ),
    "inspections": build_schema(apinumber=TEXT, days_since_inspection=INT),
    "battery": build_schema(
        corp_id=TEXT, meter=TEXT, battery_ts=TIMESTAMP, battery_voltage=DOUBLE
    ),
    "comms": build_schema(
        corp_id=TEXT, meter=TEXT, comms_ts=TIMESTAMP, percent_successful_comms=DOUBLE
    ),
}

# Maps declared column names to the aliases used by source systems.
COLUMN_ALIASES = {
    "production_date": "production_date_utc",
    "gas_production": "wellhead_extrapolated_24_hr_gas",
    "consecutive_days": "ConsecutiveDaysDeferring",
    "days_since_inspection": "DaysSinceLastInspection",
    "battery_ts": "LastBatteryVoltageReading",
    "comms_ts": "LastPercentSuccessfulCommsReading",
}

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    parse_text: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly, or raise `SourceError`.

    Name matching ignores case and underscores, so ``WellName`` resolves to ``well_name``. Casts are allowed between
    numeric types, between date and timestamp types, and from integers to strings. Strings are parsed into any type
    with ``parse_text``, and into dates with a ``date_format``. Values that cannot be parsed or do not fit the target
    type, such as 2.9 for an integer, become null.
    """
    source_schema = df.schema
    if source_schema.simpleString() == schema.simpleString():
        return df
    columns = []
    for target_field in schema:
        field = resolve_source_field(source_schema, target_field.name)
        columns.append(
            _cast_field(field, target_field.dataType, parse_text, date_format).alias(
                target_field.name
            )
        )
    return df.select(*columns)


def resolve_source_field(schema: StructType, col_name: str) -> StructField:
    """Return the source field matching a declared column name, or raise `SourceError` if it is missing."""
    by_name = {_normalise_name(field.name): field for field in schema} | {
        field.name: field for field in schema
    }
    for candidate in (
        col_name,
        _normalise_name(col_name),
        _normalise_name(COLUMN_ALIASES.get(col_name, col_name)),
    ):
        if candidate in by_name:
            return by_name[candidate]
    raise SourceError(f"column {col_name} is missing")


def _normalise_name(name: str) -> str:
    return name.replace("_", "").lower()


def _cast_field(
    field: StructField, target_type: DataType, parse_text: bool, date_format: str | None
) -> Column:
    column = col(f"`{field.name}`")
    dtype = field.dataType
    if dtype == TimestampType():
        # Offset from the epoch, because a plain cast would apply the session time zone.
        column = timestamp_add("MICROSECOND", unix_micros(column), timestamp_lit(EPOCH))
    if dtype == target_type:
        return column
    if dtype == TEXT and target_type == DATE and date_format:
        return production_date(column, date_format)
    if dtype == TEXT and parse_text:
        return _parse_text(column, target_type)
    if isinstance(dtype, FractionalType) and isinstance(target_type, IntegralType):
        return _cast_to_integral(column, target_type)
    if any(
        isinstance(dtype, family) and isinstance(target_type, family)
        for family in (NumericType, _TIME_TYPES)
    ):
        return column.try_cast(target_type)
    is_integral = isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and dtype.scale == 0
    )
    if is_integral and target_type == TEXT:
        return column.cast(target_type)
    raise SourceError(
        f"column {field.name} is {dtype.simpleString()}, not {target_type.simpleString()}"
    )


def _parse_text(column: Column, target_type: DataType) -> Column:
    if target_type == DOUBLE:
        return to_measure(column)
    if target_type == DATE:
        return production_date(column)
    if target_type == INT:
        # Exports format integer columns that contain nulls as floats, such as 3.0.
        return _cast_to_integral(to_measure(column), target_type)
    return column.try_cast(target_type)


def _cast_to_integral(column: Column, target_type: DataType) -> Column:
    return when(column % 1 == 0, column.try_cast(target_type))
