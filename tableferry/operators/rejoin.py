"""Reassemble multiline records that were split by newlines embedded in a value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions import fields
from tableferry.functions.sql import literal
from tableferry.sources.catalog import TableDefinition

LINES_PER_CHUNK = 100_000


def rejoin_broken_lines(
    lines_df: DataFrame, table: TableDefinition, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Merge lines into one row per record, for a table whose first column is numeric.

    A line starts a record if it is the first in its file, or begins with digits and the delimiter.
    ``lines_df`` must have ``file_id``, ``line_no`` and ``line_text``.

    To avoid sorting a whole file, each chunk is reassembled independently. Only the fragments at
    chunk boundaries are then merged across the file's chunks.
    """
    delimiter = table.text_format.delimiter
    record_start_pattern = literal(r"\A\d+" + fields.delimiter_pattern(delimiter))
    chunk_window = "PARTITION BY file_id, stretch ORDER BY line_no"
    chunked_df = lines_df.selectExpr(
        "file_id",
        f"line_no div {lines_per_chunk} AS stretch",
        "line_no",
        "1L AS line_count",
        "line_text AS text",
        f"if(line_text RLIKE {record_start_pattern}, line_no, NULL) AS start",
    ).selectExpr(
        "* EXCEPT (start)",
        f"max(start) OVER ({chunk_window} ROWS UNBOUNDED PRECEDING) AS start",
        f"lead(line_no) OVER ({chunk_window}) IS NULL AS ends_stretch",
    )
    fragments_df = _concat_fragments(chunked_df, "file_id", "stretch", "start")

    is_boundary = "start IS NULL OR ends_stretch"
    # A fragment with no preceding record start keeps a null start, which groups it into the
    # file's first record.
    boundary_df = fragments_df.filter(is_boundary).withColumn(
        "start", F.expr("max(start) OVER (PARTITION BY file_id ORDER BY line_no)")
    )
    interior_df = fragments_df.filter(f"NOT ({is_boundary})").drop("stretch")
    return interior_df.unionByName(
        _concat_fragments(boundary_df, "file_id", "start")
    ).selectExpr(
        "file_id",
        "line_no",
        "line_count",
        "text AS record_text",
        f"size({fields.split('text', delimiter)}) = {len(table.stored_columns)} AS is_complete",
    )


def _concat_fragments(fragments_df: DataFrame, *group_cols: str) -> DataFrame:
    sorted_texts = "sort_array(collect_list(struct(line_no, text))).text"
    return fragments_df.groupBy(*group_cols).agg(
        F.expr("min(line_no) AS line_no"),
        F.expr("sum(line_count) AS line_count"),
        F.expr(rf"array_join({sorted_texts}, '\n') AS text"),
        F.expr("bool_or(ends_stretch) AS ends_stretch"),
    )
