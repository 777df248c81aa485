"""Helpers for creating and collecting small DataFrames and checkpointing intermediate results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry import storage
from tableferry.errors import UnsupportedTableError

MAX_METADATA_ROWS = 1_000_000


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from report or catalog rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``url`` of each input file Spark listed for a scan, including empty files."""
    spark = df.sparkSession
    urls = storage.to_scala_seq(spark, df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(urls, string_encoder).toDF(), spark
    ).toDF("url")


def collect_metadata(metadata_df: DataFrame, description: str) -> list[Row]:
    """Collect column or partition metadata, failing if it exceeds any plausible catalog size."""
    rows = metadata_df.take(MAX_METADATA_ROWS + 1)
    if len(rows) > MAX_METADATA_ROWS:
        raise UnsupportedTableError(f"more than {MAX_METADATA_ROWS:,} {description}")
    return rows


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by position, using a balanced tree to keep plan analysis fast."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).union(union_all(dfs[middle:]))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so the result survives executor loss."""
    storage.get_shared_folder(df.sparkSession)
    return df.checkpoint()
