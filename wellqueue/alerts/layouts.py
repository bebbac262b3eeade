"""Schemas for priority records and the two tables published from them: the detail table and the dispatch feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wellqueue.alerts.runs import AsOf, select_schema_columns, resolve_runs
from wellqueue.functions.measures import deferment
from wellqueue.functions.times import format_run_time
from wellqueue.sources.schemas import DOUBLE, INT, TEXT, TIMESTAMP, build_schema

PRIORITY_RECORD_SCHEMA = build_schema(
    well_name=TEXT,
    corp_id=TEXT,
    facility_id=TEXT,
    area=TEXT,
    route=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    priority=TEXT,
    priority_level=INT,
    description=TEXT,
    assigned_to=TEXT,
    choke_status_created_by=TEXT,
    choke_status_date=TIMESTAMP,
    choke_status_type=TEXT,
    choke_status_action=TEXT,
    choke_status_comments=TEXT,
    gas_production=DOUBLE,
    clean_avg_gas=DOUBLE,
)

# Schema expected by consumers of the detail table.
DETAIL_SCHEMA = build_schema(
    Well_Name=TEXT,
    Corp_ID=TEXT,
    Facility_ID=TEXT,
    Area=TEXT,
    Route=TEXT,
    Latitude=DOUBLE,
    Longitude=DOUBLE,
    Priority=TEXT,
    Priority_Level=INT,
    Description=TEXT,
    Assigned_To=TEXT,
    Choke_Status_Created_By=TEXT,
    Choke_Status_Date=TIMESTAMP,
    Choke_Status_Type=TEXT,
    Choke_Status_Action=TEXT,
    Choke_Status_Comments=TEXT,
    Yesterday_Gas_Production=DOUBLE,
    Clean_Average_Gas=DOUBLE,
    Grouper=TEXT,
    Calc_Date=TEXT,
)

# Schema expected by the dispatch system.
FEED_SCHEMA = build_schema(
    FacilityKey=TEXT,
    SiteName=TEXT,
    LocationID=TEXT,
    Latitude=DOUBLE,
    Longitude=DOUBLE,
    PriorityLevel=INT,
    Grouper=TEXT,
    JobTime=DOUBLE,
    Reason=TEXT,
    Supporting_info=TEXT,
    PriorityType=TEXT,
    DefermentGas=DOUBLE,
    Person_assigned=TEXT,
    Job_Rank=INT,
    CalcDate=TEXT,
)

# Maps detail column names to dispatch feed column names where they differ.
FEED_COLUMN_MAPPING = {
    "Facility_ID": "FacilityKey",
    "Well_Name": "SiteName",
    "Corp_ID": "LocationID",
    "Priority_Level": "PriorityLevel",
    "Description": "Reason",
    "Priority": "PriorityType",
    "Assigned_To": "Person_assigned",
    "Calc_Date": "CalcDate",
}


def to_detail_table(routed_df: DataFrame, as_of: AsOf) -> DataFrame:
    """Convert routed alerts to the detail table schema, adding the run time as ``Calc_Date``."""
    renamed_df = routed_df.withColumnsRenamed(
        {
            "gas_production": "Yesterday_Gas_Production",
            "clean_avg_gas": "Clean_Average_Gas",
        }
    )
    return select_schema_columns(
        renamed_df.withColumn("Calc_Date", format_run_time(resolve_runs(as_of).time())),
        DETAIL_SCHEMA,
    )


def with_feed_columns(detail_df: DataFrame) -> DataFrame:
    """Add and rename columns for the feed without dropping any. The three columns planners fill in start as null."""
    new_columns = {
        name: lit(None).cast(FEED_SCHEMA[name].dataType)
        for name in ("JobTime", "Supporting_info", "Job_Rank")
    }
    new_columns["DefermentGas"] = deferment(
        "Clean_Average_Gas", "Yesterday_Gas_Production"
    )
    return detail_df.withColumns(new_columns).withColumnsRenamed(FEED_COLUMN_MAPPING)


def to_dispatch_feed(detail_df: DataFrame) -> DataFrame:
    """Convert the detail table to the dispatch feed schema, with one output row per input row."""
    return select_schema_columns(with_feed_columns(detail_df), FEED_SCHEMA)
