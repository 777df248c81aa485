"""Outlier detection that ranks files by their deviation from the table's baseline profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tableferry.frames import materialize
from tableferry.functions import fields
from tableferry.operators.cells import (
    IS_PRESENT,
    case_by_column_type,
    list_columns,
    column_types,
    field_cells,
)
from tableferry.operators.joins import join_lookup
from tableferry.operators.ordering import number_runs
from tableferry.sources.warehouse import Warehouse

OUTLIER_THRESHOLD = 6.0

# Metrics per file and column, each mapped to a minimum spread so that tiny differences between
# near-identical files are not flagged. Size metrics are compared on a log scale.
_RATE_METRICS = {
    "missing_rate": "0.03 + 1 / line_count",
    "invalid_rate": "0.02 + 1 / line_count",
}
_SIZE_METRICS = {
    "mean_length": "0.2",
    "typical_value": "0.2",
    "lowest_value": "1",
    "highest_value": "1",
}
_METRICS = _RATE_METRICS | _SIZE_METRICS
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def flag_unusual_files(
    warehouse: Warehouse, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return each non-empty data file's ``score``, ``deviation_rank`` and top-scoring metric.

    A table's baseline is the median of each metric across its files, which is robust to a few
    outliers or one very large file. The score is the file's largest absolute robust z-score.
    Small files get a wider tolerance because their metrics are noisier.
    """
    profiles_df = materialize(_file_profiles(warehouse))
    quartiles = (
        f"percentile_approx({m}, array(0.25, 0.5, 0.75)) AS usual_{m}" for m in _METRICS
    )
    baseline_df = (
        profiles_df.groupBy("column_no")
        .agg(
            F.expr("percentile_approx(line_count, 0.5) AS usual_lines"),
            *map(F.expr, quartiles),
        )
        .join(F.broadcast(list_columns(warehouse)), "column_no")
    )
    scores_sql = ", ".join(map(_score_metric, _METRICS))
    scored_df = (
        join_lookup(
            profiles_df, baseline_df, "column_no", len(warehouse.stored_columns)
        )
        .groupBy("file_id", "table_name", "line_count")
        .agg(F.expr(f"max(greatest({scores_sql})) AS worst"))
        .selectExpr(
            "* EXCEPT (worst)", "worst.*", f"worst.score >= {threshold} AS is_unusual"
        )
    )
    order_by = [F.desc("score"), "file_id"]
    return number_runs(scored_df, "table_name", order_by, "file_id", "deviation_rank")


def _file_profiles(warehouse: Warehouse) -> DataFrame:
    """Compute the metrics for each file and column."""

    def parse_as_double(data_type: DataType) -> str:
        parsed_expr = fields.parse("field", data_type)
        if isinstance(data_type, NumericType):
            return f"double({parsed_expr})"
        return f"if({parsed_expr} IS NULL, NULL, double('NaN'))"

    # Parse each field only once: null marks an invalid field, NaN a valid non-numeric one.
    parse_exprs = {
        dtype: parse_as_double(dtype)
        for dtype in column_types(warehouse, fields.is_parsed)
    }
    number = case_by_column_type(warehouse, parse_exprs, "double('NaN')")
    finite_value = "if(abs(number) < double('Infinity'), number, NULL)"
    return (
        field_cells(warehouse)
        .selectExpr("*", f"{number} AS number")
        .groupBy("file_id", "column_no")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"count_if({IS_PRESENT} IS NOT TRUE) / count(*) AS missing_rate"),
            F.expr(
                f"count_if({IS_PRESENT} AND number IS NULL) / count(*) AS invalid_rate"
            ),
            F.expr(f"avg(if({IS_PRESENT}, octet_length(field), NULL)) AS mean_length"),
            F.expr(f"min({finite_value}) AS lowest_value"),
            F.expr(f"max({finite_value}) AS highest_value"),
            F.expr(f"avg({_signed_log(finite_value)}) AS mean_log"),
        )
        .selectExpr(
            "* EXCEPT (mean_log)",
            "sign(mean_log) * expm1(abs(mean_log)) AS typical_value",
        )
    )


def _score_metric(measure: str) -> str:
    scale = _signed_log if measure in _SIZE_METRICS else str
    q1, median, q3 = (scale(f"usual_{measure}[{index}]") for index in range(3))
    noise_factor = "sqrt(greatest(usual_lines / line_count, 1))"
    spread = (
        f"hypot(({q3} - {q1}) / {_IQR_PER_SIGMA} * {noise_factor}, {_METRICS[measure]})"
    )
    return f"""struct(
        round(abs({scale(measure)} - {median}) / {spread}, 2) AS score,
        col_name,
        '{measure}' AS measure,
        round({measure}, 6) AS file_value,
        round(usual_{measure}[1], 6) AS usual_value
    )"""


def _signed_log(number: str) -> str:
    """Build a sign-preserving log transform of ``number``.

    Avoids Spark's ``asinh``, which returns negative infinity for values below about -10^8.
    """
    return f"(sign({number}) * log1p(abs({number})))"
