import os

import pytest



@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def prose():
    return lambda seed, words=80: " ".join(f"w{(seed * 7919 + i * 31) % 9973}x{seed}" for i in range(words))


@pytest.fixture
def frame(spark):
    """Documents with columns whose names also occur inside the operators."""
    def make(rows):
        full = [(i, text, "en", "src", 0, "k", "g", 1.5) for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, key string, group string, value double")
    return make
