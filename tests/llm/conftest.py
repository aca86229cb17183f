import os

import pytest

from chargeatlas.storage import scratch
from tests.support import physical_plan


@pytest.fixture(scope="session")
def large_data_dir():
    """Return a data directory with enough labels to evaluate a classifier."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of intermediate results materialized during a test."""
    original_write = scratch._write_and_read
    plans = []

    def capture_plan(df, *args):
        plans.append(physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_write_and_read", capture_plan)
    return plans
