"""Write lzop-compressed text files using Spark's output committer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.sources.codec import LZOP_CODEC
from tableferry.storage import OwnFolder


def write_lzo_text(lines_df: DataFrame, folder: OwnFolder) -> None:
    """Append one ``.lzo`` file per partition to ``folder``. Requires a single string column."""
    lines_df.write.mode("append").text(folder.path, compression=LZOP_CODEC)
