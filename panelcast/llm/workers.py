"""Configure the Python workers that process full document text."""

from pyspark.sql import SparkSession

from panelcast.session import ship_package

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_workers(spark: SparkSession) -> None:
    """Ship the package, and cap Arrow batches at 4 MiB unless the session already sets a limit.

    A worker holds several copies of each batch and its derived data outside the JVM heap, and by
    default a batch of text can grow to 64 MiB.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(4 * 2**20))
