from __future__ import annotations

import pandas as pd
import pytest

from depotbook.llm.bpe import ByteBpe
from depotbook.llm.queries import RANKS_FILE, TOKENIZER_FILE, tokenizer_path
from depotbook.llm.tokenizing import BlockTokenizer


@pytest.fixture(scope="session")
def vocabulary() -> ByteBpe:
    return ByteBpe.from_file(tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="session")
def tokenizer() -> BlockTokenizer:
    return BlockTokenizer.from_file(tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def labelled(sample) -> pd.DataFrame:
    """Return the sample documents left-joined to their labels, indexed by ``doc_id``."""
    docs, labels = (
        pd.read_parquet(f"{sample}/{name}.parquet") for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id")
