"""Process a log in batches, checkpointing which files and rows have been merged."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from wellqueue import filesystem
from wellqueue.scratch import materialize, working_tables
from wellqueue.sources.schemas import LONG, build_schema
from wellqueue.sources.stored import StoredTable


@working_tables()
def catch_up(
    log: DataFrame,
    id_column: str,
    merge: Callable[[DataFrame], object],
    progress_path: str,
    batches: int = 1,
    stop_after: int | None = None,
) -> int:
    """Merge unprocessed rows in roughly equal ``batches`` by ascending id, and return the number of batches merged.

    Ids may arrive out of order. Fully merged files are skipped, and rows from other files or from a database are
    anti-joined against a table of merged ids. Progress is checkpointed after each batch: if an earlier call failed
    or reached ``stop_after``, its remaining batches are processed first.
    """
    spark, row_id = log.sparkSession, col(id_column)
    progress = filesystem.read_json(spark, progress_path)
    processed_files = progress.get("files", {})
    planned_bounds = progress.get("planned", [])
    input_files = {
        url: list(filesystem.get_size_and_mtime(spark, url)) for url in log.inputFiles()
    }
    if input_files and processed_files:
        log = _filter_by_source_files(
            log,
            [
                url
                for url, stats in input_files.items()
                if processed_files.get(url) != stats
            ],
        )

    merged_ids = StoredTable(
        spark,
        f"{progress_path}.ids",
        build_schema(**{id_column: LONG}),
        "0",
        (id_column,),
    )
    if filesystem.exists(spark, merged_ids.path):
        min_id, max_id = log.agg(F.min(row_id), F.max(row_id)).first()
        log = log.join(
            merged_ids.read().filter(row_id.between(min_id, max_id)), id_column, "anti"
        )
    pending = materialize(log)

    planned_bounds += _borders(
        pending.filter(row_id > planned_bounds[-1]) if planned_bounds else pending,
        id_column,
        batches,
    )
    selected_bounds = planned_bounds[:stop_after]
    remaining = pending
    for batch_number, upper_bound in enumerate(selected_bounds, start=1):
        batch = remaining.filter(row_id <= upper_bound)
        remaining = pending.filter(row_id > upper_bound)
        merge(batch)
        merged_ids.append(batch)
        filesystem.write_json(
            spark,
            progress_path,
            {"files": processed_files, "planned": planned_bounds[batch_number:]},
        )
    if selected_bounds == planned_bounds:
        filesystem.write_json(spark, progress_path, {"files": input_files})
    return len(selected_bounds)


def _filter_by_source_files(log: DataFrame, urls: list[str]) -> DataFrame:
    """Filter by source file name, which may match extra files. Return all rows if a view hides the file metadata."""
    try:
        return log.filter(
            col("_metadata.file_name").isin([url.rpartition("/")[2] for url in urls])
        )
    except AnalysisException:
        return log


def _borders(df: DataFrame, id_column: str, batches: int) -> list[int]:
    fractions = [i / batches for i in range(1, batches + 1)]
    quantiles, max_id = df.agg(
        percentile_approx(id_column, fractions), F.max(id_column)
    ).first()
    return (
        []
        if max_id is None
        else sorted({*(bound for bound in quantiles if bound < max_id), max_id})
    )
