from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(folder) -> list[dict]:
    """The sample documents."""
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()
