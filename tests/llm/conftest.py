import base64
import os
from collections.abc import Callable
from pathlib import Path

import pytest
import tiktoken

from duecast.llm.bpe import SPLIT_PATTERN, BytePairTokenizer
from duecast.llm.queries import TOKENIZER_VERSION, load_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> BytePairTokenizer:
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_encoder() -> Callable[[str], list[int]]:
    """Return a reference tiktoken encoder with the same vocabulary as `tokenizer`."""
    vocab_text = Path(
        os.environ["TOKENIZER_DIR"], f"{TOKENIZER_VERSION}.tiktoken"
    ).read_text()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, vocab_text.splitlines())
    }
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
