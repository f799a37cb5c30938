"""Vocabulary files of public tokenizers, as tasks open them.

Files are named by path, by default in the folder that the environment variable TOKENIZER_DIR names in every Python
process. They must be readable on all machines.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def vocabulary_file(name: str) -> str:
    """The path of a vocabulary file: `name` itself if it has a folder, else that file in TOKENIZER_DIR."""
    return name if os.path.dirname(name) else str(Path(os.environ["TOKENIZER_DIR"]) / name)


@lru_cache(maxsize=4)
def byte_pair_ranks(name: str) -> dict[bytes, int]:
    """Tokens and their ids from a tiktoken rank file."""
    with open(vocabulary_file(name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def byte_pair_encoding(name: str) -> tiktoken.Encoding:
    """A byte-level encoding without special tokens, built once per process."""
    return tiktoken.Encoding(os.path.basename(name), pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks=byte_pair_ranks(name))
