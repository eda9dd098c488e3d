"""Spark session settings used by the library. Override them with ``--conf``, for example."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession, default: int | None = None) -> int:
        """Return the configured value, falling back to ``default``, then the setting's default."""
        return int(
            spark.conf.get(self.key, str(self.default if default is None else default))
        )


# Target maximum rows per chunk when splitting an oversized series or cross-section.
CHUNK_ROWS = Limit("spark.panelcast.chunkRows", 2_000_000)

# Average number of values (rows times columns) per task in a window or keyed operation.
TASK_VALUES = Limit("spark.panelcast.taskValues", 2**21)

# Broadcast threshold, in measured bytes, for a lookup table or a batch of models.
BROADCAST_BYTES = Limit("spark.panelcast.broadcastBytes", 64 * 2**20)

# Number of values (rows times columns) per block of training data.
BLOCK_VALUES = Limit("spark.panelcast.blockValues", 2**22)

# Concurrent tree fitting: 1 = always, 0 = never, unset = searches only. See ``models.boosting``.
MAX_CONCURRENCY = Limit("spark.panelcast.sideBySide", 0)


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Limit the size of generated methods for wide rows, unless the session already sets a limit.

    The JVM does not JIT-compile methods over 8000 bytes. By default Spark generates larger ones
    for a few dozen columns, and they then run about ten times slower.
    """
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, "8000")
