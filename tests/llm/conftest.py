import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rollbook.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes a text to token ids directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def small_batches(settings):
    """Split even small tables into several range partitions and many Arrow batches."""
    settings(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )
