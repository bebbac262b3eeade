"""Collapse duplicate rows into one row and a count, so that large groups of duplicates are cheap to process."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

COPIES_PER_CHUNK = 10_000


def count_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return the distinct rows, with the number of occurrences of each in ``count_col``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def expand_copies(
    df: DataFrame, count_col: str = "copies", chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Undo `count_copies`, numbering each row's copies from 1 in ``copy_number``.

    To avoid skew, each row's copies are split into chunks, which are repartitioned before being exploded.
    """
    chunk_start = col("_first_copy")
    chunks = df.withColumn(
        "_first_copy", explode(sequence(lit(1), col(count_col), lit(chunk)))
    )
    copy_numbers = sequence(chunk_start, least(chunk_start + chunk - 1, col(count_col)))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    repartitioned = chunks.repartition(num_partitions, *chunks.columns)
    return repartitioned.withColumn("copy_number", explode(copy_numbers)).drop(
        "_first_copy"
    )
