"""A picklable byte-level BPE tokenizer that can be broadcast to executors."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import tiktoken

# The pre-tokenization regex that published byte-level BPE vocabularies apply before merging.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The regex engine overflows on runs of about a million characters, so texts are encoded in chunks.
MAX_CHUNK_CHARS = 200_000
_LAST_WORD_END_PATTERN = re.compile(r".*\S(?=[ \n])", re.DOTALL)


class Tokenizer:
    """BPE tokenizer loaded from a ``.tiktoken`` rank file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    The file is read on the driver. The first id after the vocabulary is both the end-of-text and padding token.
    """

    def __init__(self, path: str | None = None):
        self._ranks = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()
        self.end_of_text = (
            max(int(line.split()[-1]) for line in self._ranks.splitlines()) + 1
        )
        self._encoding = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoding": None}

    def encode(self, text: str) -> np.ndarray:
        """Return the full text's token ids plus the end-of-text id. Special tokens are encoded as ordinary text."""
        if self._encoding is None:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, self._ranks.splitlines())
            }
            self._encoding = tiktoken.Encoding(
                "corpus",
                pat_str=PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        encoded_chunks = [
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in _split_into_chunks(text)
        ]
        return np.concatenate([*encoded_chunks, [self.end_of_text]]).astype(np.int32)


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split a long text at word ends, which preserves tokenization, or at ``MAX_CHUNK_CHARS`` if a chunk has none."""
    start = 0
    while len(text) - start > MAX_CHUNK_CHARS:
        match = _LAST_WORD_END_PATTERN.match(text, start, start + MAX_CHUNK_CHARS)
        end = match.end() if match else start + MAX_CHUNK_CHARS
        yield text[start:end]
        start = end
    yield text[start:]
