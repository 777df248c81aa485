"""Configure Spark's bundled LZO codec, which needs no native library but is disabled by default.

Without it, Spark silently returns the compressed bytes of a ``.lzo`` file as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrameReader, SparkSession

from tableferry import storage

LZOP_CODEC = "io.airlift.compress.lzo.LzopCodec"

_CODECS_CONFIG_KEY = "io.compression.codecs"
# The lzop tool writes 256 KiB blocks, four times the codec's default buffer size.
_BUFFER_SIZE_OPTIONS = {"io.compression.codec.lzo.buffersize": str(2**18)}


def lzo_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that decompresses ``.lzo`` files and fails on corrupt or missing files."""
    options = {
        _CODECS_CONFIG_KEY: LZOP_CODEC,
        "ignoreCorruptFiles": "false",
        "ignoreMissingFiles": "false",
    }
    return spark.read.options(**options, **_BUFFER_SIZE_OPTIONS)


def register_codec(spark: SparkSession) -> None:
    """Register the lzop codec on the session if it has none, as Hive readers take no options."""
    codecs = spark.conf.get(_CODECS_CONFIG_KEY, None) or storage.get_hadoop_setting(
        spark, _CODECS_CONFIG_KEY
    )
    if not codecs or "LzopCodec" not in codecs:
        spark.conf.set(
            _CODECS_CONFIG_KEY, f"{codecs},{LZOP_CODEC}" if codecs else LZOP_CODEC
        )
        for name, value in _BUFFER_SIZE_OPTIONS.items():
            spark.conf.set(name, value)
