import pyarrow.parquet as pq
import pytest

from hireloom.llm.tokenizer import load_vocabulary


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()
