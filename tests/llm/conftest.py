from __future__ import annotations

from collections.abc import Callable

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.texts import COLLIDING_COLUMN_NAMES, DOCS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def documents(table) -> Callable[..., DataFrame]:
    """Build a multi-partition documents DataFrame from (doc_id, text) rows."""
    return lambda *rows: table(DOCS_SCHEMA, *rows).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(documents) -> DataFrame:
    """Return documents with null, empty and very long texts, null and duplicate ids, a duplicate row and colliding column names."""
    return documents(*EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in COLLIDING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def sql_rows() -> Callable[[str, str], list[tuple]]:
    """Run a DuckDB query against the corpus tables in a directory."""

    def run_query(data_dir: str, query: str) -> list[tuple]:
        with duckdb.connect() as connection:
            for name in ("documents", "embeddings", "labels"):
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
            return connection.sql(query).fetchall()

    return run_query
