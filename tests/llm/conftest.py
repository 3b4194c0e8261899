from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
import tokenizers
from pyspark.sql import SparkSession

from duecast.llm.queries import VOCABULARY

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library_ids(vocabularies: Path):
    """Return a function that encodes a full text to reference token ids using the ``tokenizers`` library."""
    tokenizer = tokenizers.Tokenizer.from_file(str(vocabularies / VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def small_batches(at_scale: SparkSession) -> Iterator[SparkSession]:
    """Use a small Arrow batch size so that groups span batch boundaries."""
    at_scale.conf.set(ARROW_BATCH_SIZE_KEY, "7")
    yield at_scale
    at_scale.conf.unset(ARROW_BATCH_SIZE_KEY)
