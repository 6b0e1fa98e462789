import random

import pytest

from stockpot.llm.pieces import PieceVocabulary, load_vocabulary


@pytest.fixture
def draw() -> random.Random:
    return random.Random(0)


@pytest.fixture(scope="session")
def vocabulary() -> PieceVocabulary:
    return load_vocabulary()
