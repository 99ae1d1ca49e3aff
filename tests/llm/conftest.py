import os
from pathlib import Path

import pytest


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs are shuffled like large ones."""
    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
