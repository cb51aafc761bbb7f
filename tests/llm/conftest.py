import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from riskspark.llm.tokens import DEFAULT_TOKENIZER, Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder of tokenizer files", pytrace=False)
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(spark, tokenizer_dir) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir):
    """Return a reference encoder that uses the `tokenizers` library and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="session")
def tiny_texts(tiny) -> dict[int, str]:
    rows = pq.read_table(f"{tiny}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
