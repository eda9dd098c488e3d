"""Synthetic text generation and DataFrame helpers for the LLM tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Syllables for each synthetic language.
SYLLABLES = {
    "north": ["sk", "ar", "ull", "fj", "ord", "en", "vik"],
    "south": ["lo", "mi", "za", "ción", "que", "ra", "ño"],
    "east": ["жи", "ло", "ста", "вет", "ный", "про"],
    "west": ["th", "wh", "ing", "ea", "ou", "ly", "en"],
}


def generate_text(rng: random.Random, num_words: int, language: str = "west") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def create_jvm_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so that reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    return any(
        node in get_physical_plan(df)
        for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )


def compute_components_and_degrees(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to (smallest ID in its connected component, node degree)."""
    adjacency = {node: set() for node in ids}
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return {
        node: (component_ids[node], len(neighbours))
        for node, neighbours in adjacency.items()
    }
