import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library(tokenizer_path):
    """The tokenizers library with the same vocabulary, as the reference."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path)


# Invented texts with what tokenizers stumble over.
ODD_TEXTS = [
    None, "", " ", "  ", "\n", " \n x", "a", "It's we'll they've 'tis ''s 'x 'r 'l", "tabs\t\tand  spaces   x ", "éàç ß 中文字 😀😀", "12 345abc ½",
    "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "x" * 5000, "ab " * 4000, " " * 300 + "y", "\0nul\0", "don't stop " * 3, "don't stop " * 3,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts under ids that repeat or are null, beside columns whose names clash."""
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)] + [(3, "again", "x", 1), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int").repartition(3)
