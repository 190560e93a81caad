import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    columns = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture(scope="session")
def model_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
