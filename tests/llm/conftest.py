"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from tablecensus.llm.tokens import read_tokenizer
from tests.llm.corpus import LARGE_CORPUS_CONF
from tests.support import session_settings


@pytest.fixture(params=[{}, LARGE_CORPUS_CONF], ids=["ordinary", "as_if_vast"])
def any_scale(spark, request):
    with session_settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def tokenizer():
    return read_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a reference encoder that tokenizes the full text in one library call and appends the EOS token."""
    reference_tokenizer = Tokenizer.from_str(tokenizer)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]
