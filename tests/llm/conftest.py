import os
from pathlib import Path

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def vocabularies():
    """Return the directory containing the public tokenizer files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
