"""DataFrames built from small sets of in-memory records, such as scores and statistics."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.functions.scalar import from_exact_json


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from records, keeping only the fields in the schema.

    Converting through Arrow embeds the rows in the plan, so reading them starts no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


def json_constant(spark: SparkSession, json_str: str, dtype: str) -> Column:
    """Parse a large constant array or struct from JSON and return it as a scalar subquery.

    A literal would be copied into every expression that references it, and Spark would spend
    more time printing and comparing the query plan than executing it.
    """
    json_df = spark.createDataFrame(pa.table({"json": [json_str]}))
    return json_df.selectExpr(from_exact_json("json", dtype)).scalar()
