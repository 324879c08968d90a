import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from oddbeat.llm.tables import MAX_BROADCAST_ROWS
from oddbeat.session import overridden_settings
from oddbeat.sources.small import create_dataframe
from tests.llm import corpus
from tests.support.compare import read_table_rows


@pytest.fixture(scope="session")
def sample_docs(medium_dir):
    return read_table_rows(medium_dir, "documents")


@pytest.fixture(scope="session")
def awkward(spark):
    return create_dataframe(
        spark, corpus.EDGE_CASE_DOCS, corpus.DOCS_SCHEMA
    ).repartition(3)


@pytest.fixture
def long_lookups(spark):
    """Disable broadcast joins by treating every lookup table as too large to broadcast."""
    no_broadcast_conf = {
        MAX_BROADCAST_ROWS.key: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden_settings(spark, no_broadcast_conf):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def token_ids(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
