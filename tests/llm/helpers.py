"""DataFrame builders, synthetic text generators and assertions for the corpus tests."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.queries import TABLE_SCHEMAS

DOCS_SCHEMA = "doc_id bigint, text string"


def table(spark: SparkSession, rows, schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    """Add the named columns, a column with a dotted name, and an unhashable map column."""
    extra_columns = {name: lit("extra") for name in [*names.split(), "a.b"]}
    return df.withColumns({**extra_columns, "tags": create_map(lit(1), lit(2))})


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=6)) for _ in range(count)
    ]


def prose(seed: int, n_words: int) -> str:
    """Generate a text of ``n_words`` random words."""
    return " ".join(generate_words(seed, n_words))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, allowing mixed types and nulls."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((_normalize_value(tuple(row)) for row in rows), key=repr)


def spy_on_tally_row_counts(monkeypatch, module) -> list[int]:
    """Patch ``module.map_with_tally`` and return a list recording each call's input row count."""
    row_counts, original = [], module.map_with_tally

    def spy(df: DataFrame, *args, **kwargs) -> DataFrame:
        row_counts.append(df.count())
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, "map_with_tally", spy)
    return row_counts


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that columns and rows match the SQL output over the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert sort_rows(result) == sort_rows(expected.fetchall())


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value
