"""Pre-tokenize text for byte-level BPE. Merges never cross pre-token boundaries."""

import sys
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# A code point that Unicode will never assign.
_UNASSIGNED = "\uffff"


class PreTokenizer:
    """Regex pre-tokenizer that produces the same splits as tiktoken.

    The ``regex`` module may support a newer Unicode version than tiktoken, which treats the added
    letters and numbers as unassigned. They are masked during matching so token ids stay the same.
    """

    def __init__(self, pattern: str):
        unsupported_chars = _find_unsupported_alphanumerics()
        self._pattern = regex.compile(pattern)
        self._any_newer = f"[{_UNASSIGNED}{unsupported_chars}]"
        self._mask = dict.fromkeys(map(ord, unsupported_chars), _UNASSIGNED)

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the pre-tokens of each text, in order."""
        mask_flags = pc.match_substring_regex(texts, self._any_newer).to_pylist()
        for text, needs_mask in zip(texts.to_pylist(), mask_flags):
            if needs_mask:
                matches = self._pattern.finditer(text.translate(self._mask))
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text, concurrent=False)


@cache
def _find_unsupported_alphanumerics() -> str:
    """Return the characters that ``regex`` treats as letters or numbers but tiktoken does not."""
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]+", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    non_alnum_encoding = tiktoken.Encoding(
        "character classes",
        pat_str=r"[^\p{L}\p{N}]",
        mergeable_ranks={bytes([byte]): byte for byte in range(256)},
        special_tokens={},
    )
    return non_alnum_encoding.decode(
        non_alnum_encoding.encode_ordinary("".join(alphanumerics))
    )
