"""Split a backlog into consecutive, disjoint batches that together cover the whole table."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.sources.scratch import ScratchTable


def split_by_arrival(df: DataFrame, id_column: str, count: int) -> list[DataFrame]:
    """Split rows into equal, ascending ranges of a non-null ID. Each range filter is pushed down to the scan."""
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return []
    bounds = sorted(
        {min_id + (max_id + 1 - min_id) * index // count for index in range(count + 1)}
    )
    return [
        df.filter(F.col(id_column).between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


def split_into_file_batches(lines: DataFrame, count: int) -> list[DataFrame]:
    """Split lines into batches of whole files, ordered by the arrival of each file's first line."""
    files = ScratchTable(
        lines.groupBy("file_name").agg(F.min("line_id").alias("first_line_id"))
    ).broadcast_if_few()
    return [
        lines.join(batch, "file_name", "left_semi")
        for batch in split_by_arrival(files, "first_line_id", count)
    ]
