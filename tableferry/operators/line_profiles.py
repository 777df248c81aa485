"""Line-level profiling: checksums, line lengths, encoding issues, delimiters and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.sql import literal, zero_if_null
from tableferry.operators.checksums import raw_checksum
from tableferry.operators.ordering import number_runs
from tableferry.sources.warehouse import Warehouse

# Listed in order of preference, which is used to break ties.
CANDIDATE_DELIMITERS = (",", "|", "\t", ";", "\x01")

_IS_NON_ASCII = "octet_length(line_text) != length(line_text)"
_CHARACTER_TESTS = {
    "non_ascii_lines": _IS_NON_ASCII,
    "replacement_lines": _IS_NON_ASCII + r" AND line_text RLIKE r'\x{FFFD}'",
    "control_lines": r"replace(line_text, delimiter) NOT RLIKE r'\A[^\x00-\x1F\x7F]*+\z'",
    "separator_lines": _IS_NON_ASCII
    + r" AND line_text RLIKE r'[\x85\x{2028}\x{2029}]'",
    # Mojibake: UTF-8 that was decoded as Latin-1 and re-encoded.
    "garbled_lines": _IS_NON_ASCII + r" AND line_text RLIKE r'[\xC2\xC3][\x80-\xBF]'",
}


def raw_checksums(warehouse: Warehouse) -> DataFrame:
    """Compute the ``line_count`` and ``hash_sum`` of each table's raw text."""
    checksums_df = raw_checksum(
        warehouse.data_lines("table_name", "pattern"), "pattern", ["table_name"]
    )
    return warehouse.catalog.join(checksums_df, "table_name", "left").selectExpr(
        "table_name", *zero_if_null("line_count", "hash_sum")
    )


def encoding_audit(warehouse: Warehouse) -> DataFrame:
    """Count each table's lines with suspected encoding errors or non-printing characters."""
    count_exprs = (
        F.expr(f"count_if({cond}) AS {name}") for name, cond in _CHARACTER_TESTS.items()
    )
    counts_df = (
        warehouse.data_lines("table_name", "delimiter")
        .withColumn("line_text", F.expr("make_valid_utf8(line_text)"))
        .groupBy("table_name")
        .agg(F.expr("count(*) AS line_count"), *count_exprs)
    )
    return warehouse.catalog.join(counts_df, "table_name", "left").selectExpr(
        "table_name", *zero_if_null("line_count", *_CHARACTER_TESTS)
    )


def approx_line_lengths(warehouse: Warehouse, accuracy: int = 2000) -> DataFrame:
    """Compute each table's total bytes and approximate line length percentiles.

    The relative rank error of the percentiles is ``1 / accuracy``.
    """
    return (
        warehouse.data_lines("table_name")
        .selectExpr("table_name", "bigint(octet_length(line_text)) AS bytes")
        .groupBy("table_name")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(bytes) AS total_bytes"),
            F.expr("max(bytes) AS max_bytes"),
            F.expr(f"percentile_approx(bytes, array(0.5, 0.9, 0.99), {accuracy}) AS p"),
        )
        .selectExpr(
            "* EXCEPT (p)",
            "p[0] AS p50_bytes",
            "p[1] AS p90_bytes",
            "p[2] AS p99_bytes",
        )
    )


def detect_delimiters(warehouse: Warehouse) -> DataFrame:
    """Infer each data file's delimiter and check it against the declared one.

    Picks the candidate that occurs the same number of times on the most lines. Lines are
    aggregated before the join to the file listing, so a very large file does not become a hot key.
    """
    candidates = [literal(candidate) for candidate in CANDIDATE_DELIMITERS]
    occurrences_expr = (
        f"posexplode(array({', '.join(map(_count_occurrences, candidates))}))"
    )
    score_expr = (
        "if(times > 0, struct(lines, times, -candidate_no AS preference), NULL)"
    )
    best_candidates_df = (
        warehouse.lines.selectExpr(
            "file_id", f"{occurrences_expr} AS (candidate_no, times)"
        )
        # Keep the first candidate's zero counts so that its rows sum to the total line count.
        .filter("times > 0 OR candidate_no = 0")
        .groupBy("file_id", "candidate_no", "times")
        .agg(F.expr("count(*) AS lines"))
        .groupBy("file_id")
        .agg(
            F.expr(f"max({score_expr}) AS best"),
            F.expr("sum(if(candidate_no = 0, lines, 0)) AS line_count"),
        )
    )
    detected_delimiter = f"get(array({', '.join(candidates)}), -best.preference)"
    return best_candidates_df.join(warehouse.data_files(), "file_id").selectExpr(
        "file_id",
        "table_name",
        f"{detected_delimiter} AS detected_delim",
        "best.times + 1 AS field_count",
        "coalesce(best.lines, 0) AS supporting_lines",
        "line_count",
        f"{detected_delimiter} = delimiter AS agrees",
    )


def layout_changes(warehouse: Warehouse) -> DataFrame:
    """Group each table's consecutive files into runs by their most common field count."""
    files_df = (
        warehouse.data_lines("delimiter")
        .groupBy(
            "file_id", F.expr(f"{_count_occurrences('delimiter')} + 1 AS field_count")
        )
        .agg(F.expr("count(*) AS lines"))
        .groupBy("file_id")
        .agg(
            F.expr("max(struct(lines, field_count)).field_count AS field_count"),
            F.expr("sum(lines) AS lines"),
        )
        .join(warehouse.data_files(), "file_id")
        .selectExpr(
            "table_name", "written_at", "file_id", "field_count", "lines", "width"
        )
    )
    return (
        number_runs(
            files_df, "table_name", ["written_at", "file_id"], "field_count", "run_no"
        )
        .groupBy(
            "table_name", "run_no", "field_count", F.expr("width AS declared_count")
        )
        .agg(
            F.expr("min(written_at) AS first_written_at"),
            F.expr("max(written_at) AS last_written_at"),
            F.expr("count(*) AS file_count"),
            F.expr("sum(lines) AS line_count"),
        )
    )


def _count_occurrences(char_expr: str) -> str:
    removed_bytes = (
        f"octet_length(line_text) - octet_length(replace(line_text, {char_expr}))"
    )
    return f"int(({removed_bytes}) div octet_length({char_expr}))"
