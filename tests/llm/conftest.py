from types import SimpleNamespace

import pytest
from tokenizers import Tokenizer

from metricroll.llm.bpe import BytePairCodec, tokenizer_path
from metricroll.llm.sketch import Blocks


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec(tokenizer_path())


@pytest.fixture(scope="session")
def library():
    """Load a reference tokenizer from the ``tokenizers`` library, with the same vocabulary as ``codec``."""
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture
def watch_deals(monkeypatch):
    """Provide a function that spies on a module's ``Blocks.deal`` calls and returns the list recording their results."""

    def install_spy(module):
        recorded_blocks = []

        def record_call(*args):
            recorded_blocks.append(Blocks.deal(*args))
            return recorded_blocks[-1]

        monkeypatch.setattr(module, "Blocks", SimpleNamespace(deal=record_call))
        return recorded_blocks

    return install_spy
