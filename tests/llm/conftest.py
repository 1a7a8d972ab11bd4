import os
from pathlib import Path

import pytest

from tests.llm.corpus import physical_plan
from viewtrail.llm import common


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to sample tables with enough labelled rows for held-out evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(autouse=True)
def few_partitions(settings) -> None:
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def checkpointed_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate DataFrame that the operators checkpoint."""
    plans = []
    original_materialize = common.materialize

    def record_plan(df):
        plans.append(physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(common, "materialize", record_plan)
    return plans
