"""Byte-level BPE ids inside tasks."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

END_OF_TEXT = "<|endoftext|>"
#: The split pattern published with the vocabulary.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

LONG_GAP = re.compile(r"\s{100000}")  # the faster encoder fails at a million


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file of the byte-level vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit numbers.

    Texts with very long white space go to the slower tokenizer beside the rank
    file, which gives the same ids and takes any text.
    """
    encoding = _encoding(path)

    def encode(text: str) -> bytes:
        if len(text) >= 100_000 and LONG_GAP.search(text):
            ids = _tokenizer(path).encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    return encode
