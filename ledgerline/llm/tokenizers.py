"""A byte-level BPE vocabulary as ranks, read once and sent to the workers."""

from __future__ import annotations

import base64

import tiktoken

#: The split pattern of the rank files: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankTokenizer:
    """Encodes text by ranks; strings of special tokens are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.encoding = None

    @classmethod
    def load(cls, path: str) -> RankTokenizer:
        return cls(read_ranks(path))

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "encoding": None}

    def encode(self, text: str) -> list[int]:
        if self.encoding is None:  # built on first use in each worker
            self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return self.encoding.encode_ordinary(text)
