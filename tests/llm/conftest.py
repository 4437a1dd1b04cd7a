import os
from pathlib import Path

import pytest
from hypothesis import settings

from tests.support import configured

# Arrow loads its kernels on the first call in a process, which could push an arbitrary example past the deadline.
settings.register_profile("no deadline", deadline=None)
settings.load_profile("no deadline")


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Reduce shuffle partitions, since the test corpora are tiny and each partition costs a Python task."""
    if "spark" not in request.fixturenames:
        yield
        return
    with configured(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": 3}
    ):
        yield


@pytest.fixture(scope="session")
def tokenizers_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def tiny_buffers(monkeypatch):
    """Shrink buffer sizes so that a small corpus spans many slices, buckets and rounds, like a large one."""
    monkeypatch.setattr("firmatlas.llm.frames.SLICE_BYTES", 2_000)
    monkeypatch.setattr("firmatlas.llm.census.RECORDS_AT_ONCE", 100)
    monkeypatch.setattr("firmatlas.llm.census.TEXT_BYTES_PER_BUCKET", 20_000)
