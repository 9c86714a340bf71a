from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_edge_case_rows, table, with_conflicting_columns


@dataclass(frozen=True)
class Corpus:
    """A folder with ``documents.parquet``."""

    path: str

    @property
    def rows(self) -> list[dict]:
        return pq.read_table(f"{self.path}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def small_sample_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, spark, small_sample_dir, tmp_path_factory) -> Corpus:
    """Provide the sample data, edge-case rows with conflicting column names, or an empty table."""
    if request.param == "sample":
        return Corpus(small_sample_dir)
    folder = tmp_path_factory.mktemp(request.param)
    docs = table(spark, make_edge_case_rows() if request.param == "odd" else [])
    with_conflicting_columns(docs).write.parquet(str(folder / "documents.parquet"))
    return Corpus(str(folder))


@pytest.fixture
def plan_of():
    return lambda df: df._jdf.queryExecution().executedPlan().toString()
