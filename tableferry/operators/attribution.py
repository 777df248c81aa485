"""Predict which table an orphan file belongs to, using naive Bayes on field format features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import materialize
from tableferry.functions.sql import literal
from tableferry.operators.joins import join_lookup
from tableferry.operators.line_profiles import CANDIDATE_DELIMITERS
from tableferry.sources.warehouse import Warehouse

FOLDS = 5
FEATURE_BUCKETS = 2**14

# Normalize every file to this weight so that one huge file cannot dominate its table. Weights and
# scores are integers, so their sums do not depend on Spark's aggregation order.
_FILE_WEIGHT = 1_000_000
_SMOOTHING = 1
# Sentinel feature added to every file at full weight, used to compute each table's total.
_TOTAL = -1
_ANY_DELIMITER = literal(f"[{''.join(CANDIDATE_DELIMITERS)}]")


def attribute_stray_files(warehouse: Warehouse, num_folds: int = FOLDS) -> DataFrame:
    """Return ``predicted_table`` for each orphan file, and for each data file as validation.

    Features come only from line text. Data files are cross-validated over ``num_folds`` folds, each
    scored by a model trained on the others. The models are just sums, so one pass trains them all.
    """
    eligible_files = warehouse.classified_files().filter(
        "skip_reason IS NULL OR table_name IS NULL"
    )
    fold_expr = f"if(table_name IS NULL, {num_folds}, int(pmod(xxhash64(file_id), {num_folds}))) AS fold"
    features_df = materialize(
        _file_features(warehouse.lines)
        .join(eligible_files, "file_id")
        .selectExpr("file_id", "table_name", "line_count", "features", fold_expr)
    )
    weights_df = features_df.selectExpr("* EXCEPT (features)", "inline(features)")

    # The last model is trained on all folds and is used to score orphan files.
    fold_sums = ", ".join(
        f"sum(if(fold = {held_out}, 0, weight))" for held_out in range(num_folds + 1)
    )
    models_df = (
        weights_df.filter("table_name IS NOT NULL")
        .groupBy("feature", F.expr("table_name AS label"))
        .agg(F.expr(f"array({fold_sums}) AS seen"))
    )

    scaled_count = f"seen[fold] / {_SMOOTHING}"
    log_likelihood = f"if(feature = {_TOTAL}, -ln({scaled_count} + {FEATURE_BUCKETS}), ln({scaled_count} + 1))"
    return (
        join_lookup(
            weights_df,
            models_df,
            "feature",
            (FEATURE_BUCKETS + 1) * len(warehouse.tables),
        )
        .groupBy("file_id", "table_name", "line_count", "label")
        .agg(
            F.expr("max(seen[fold]) = 0 AS is_unseen"),
            F.expr(f"sum(bigint(weight * {log_likelihood})) AS score"),
        )
        .groupBy("file_id", "table_name", "line_count")
        .agg(F.expr("min(struct(is_unseen, -score, label)).label AS predicted_table"))
    )


def _file_features(lines: DataFrame) -> DataFrame:
    """Return each file's ``line_count`` and weighted ``features``, hashed into fixed buckets.

    Each line produces one feature for its delimiter and field count, plus one per field for its
    position, length, first character's class, and whether it contains a period or a space.
    """
    first_char_class = """CASE
        WHEN ascii(field) BETWEEN ascii('0') AND ascii('9') THEN ascii('0')
        WHEN ascii(field) BETWEEN ascii('a') AND ascii('z') THEN ascii('a')
        WHEN ascii(field) BETWEEN ascii('A') AND ascii('Z') THEN ascii('A')
        ELSE least(ascii(field), 128)
    END"""
    length_bucket = (
        "if(length(field) < 16, length(field), 12 + int(log2(length(field))))"
    )
    format_hash = f"xxhash64(place, {first_char_class}, {length_bucket}, contains(field, '.'), contains(field, ' '))"
    layout = f"regexp_extract(line_text, {_ANY_DELIMITER}, 0) || size(fields)"
    feature = (
        f"int(pmod(if(place = 0, xxhash64(field), {format_hash}), {FEATURE_BUCKETS}))"
    )
    weighted_feature = (
        f"struct(f.feature, f.times * {_FILE_WEIGHT}BD div all_times AS weight)"
    )
    total_feature = f"struct({_TOTAL} AS feature, {_FILE_WEIGHT}L AS weight)"
    return (
        lines.selectExpr("*", f"split(line_text, {_ANY_DELIMITER}, -1) AS fields")
        .selectExpr(
            "file_id", f"posexplode(concat(array({layout}), fields)) AS (place, field)"
        )
        .groupBy("file_id", F.expr(f"{feature} AS feature"))
        .agg(F.expr("count(*) AS times"), F.expr("count_if(place = 0) AS lines"))
        .groupBy("file_id")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(times) AS all_times"),
            F.expr("collect_list(struct(feature, times)) AS counts"),
        )
        .selectExpr(
            "file_id",
            "line_count",
            f"concat(transform(counts, f -> {weighted_feature}), array({total_feature})) AS features",
        )
    )
