"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` points to the directory containing the vocabulary files."""

import pytest

from panewright.llm.bpe import Tokenizer
from panewright.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture
def scattered(configure) -> None:
    """Make small inputs behave like large ones: multiple partitions, tiny Arrow batches and no broadcast joins."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_LIMIT_SETTING: "-1",
        }
    )
