"""Tests for exporting text tables and profiling the export. Anomalous files are synthetic."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import pytest

from tableferry.operators.outliers import flag_unusual_files
from tableferry.plans.export import export_warehouse
from tests.support import (
    SPARK_JOB_ERRORS,
    assert_rows_equal,
    definition,
    to_local_path,
    encode_lzop,
    create_text_table,
)


def test_export_preserves_file_names_and_line_numbers(spark, space, setting):
    line_counts = {"a.lzo": 3, "b %41+.lzo": 40, "7-large.lzo": 2500, "none.lzo": 0}
    lines_by_file = {
        name: [f"{n},x" for n in range(count)] for name, count in line_counts.items()
    }
    files = {name: "\n".join(lines) for name, lines in lines_by_file.items()}
    flat = create_text_table(
        space, "id int, a array<string>", files | {"old/a.lzo": "9"}, name="flat"
    )
    by_year = {f"y=1-2/{name}": text for name, text in files.items()}
    partitioned = create_text_table(
        space, "id int, a varchar(3), y string", by_year, keys=["y"], name="split"
    )
    tables = [
        definition(space, "id int", name="absent"),
        flat,
        replace(partitioned, comment="by year"),
    ]

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    setting("spark.sql.files.minPartitionNum", 1)
    export = export_warehouse(spark, tables, space.destination)
    assert export.tables == tables
    assert (export.files.count(), export.data_files().count()) == (9, 8)
    assert_rows_equal(
        export.data_lines("file_name").select("file_name", "line_no", "line_text"),
        (
            (folder + name, line_no, line)
            for folder in ("", "y=1-2/")
            for name, lines in lines_by_file.items()
            for line_no, line in enumerate(lines, start=1)
        ),
    )


def test_failed_export_leaves_no_partial_output(spark, space):
    table = create_text_table(space, "id int", {"a.lzo": encode_lzop("1")[:-4]})
    with pytest.raises(SPARK_JOB_ERRORS):
        export_warehouse(spark, [table], space.destination)
    assert [path.name for path in to_local_path(space.folder).iterdir()] == [table.name]


def test_flags_only_injected_outlier_files(spark, space):
    rng = Random(3)

    def generate_readings(template: str, scale: float = 1, count: int = 60) -> str:
        return "\n".join(
            template.format(rng.gauss(230, 5) * scale) for _ in range(count)
        )

    files = {
        f"{n}.lzo": generate_readings("north,{:.1f}", count=20 + 10 * n)
        for n in range(20)
    }
    files["no_site.lzo"] = generate_readings(",{:.1f}")
    files["units.lzo"] = generate_readings("north,{:.0f} V")
    files["shifted.lzo"] = generate_readings("north,{:.0f}", scale=-1e7)
    table = create_text_table(space, "site string, volts double", files)

    export = export_warehouse(spark, [table], space.destination)
    outliers_df = (
        flag_unusual_files(export).join(export.files, "file_id").filter("is_unusual")
    )
    assert_rows_equal(
        outliers_df.selectExpr(
            "file_name", "col_name", "measure", "deviation_rank <= 3"
        ),
        [
            ("no_site.lzo", "site", "missing_rate", True),
            ("units.lzo", "volts", "invalid_rate", True),
            ("shifted.lzo", "volts", "typical_value", True),
        ],
    )
