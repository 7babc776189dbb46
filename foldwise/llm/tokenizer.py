"""A tokenizer for a published byte-level BPE vocabulary that can be serialised to executors."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenisation pattern that the vocabulary was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so longer words are encoded in chunks of this size.
_MAX_RUN_LENGTH = 4096


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by a rank file. The next two free ids are end-of-document and padding."""

    name: str
    rank_file: bytes
    end_id: int

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "Tokenizer":
        """Load a `.tiktoken` file. Defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        rank_file = path.read_bytes()
        return cls(path.name, rank_file, max(map(int, rank_file.split()[1::2])) + 1)

    @property
    def pad_id(self) -> int:
        """The token id used to pad the last sequence."""
        return self.end_id + 1

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype that holds every token id."""
        return np.dtype("<u2" if self.pad_id < 2**16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding. Special-token strings in documents are ordinary text."""
        lines = map(bytes.split, self.rank_file.splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        # With no special tokens defined, the special-token search would stop at every character.
        special_tokens = {"<|endoftext|>": self.end_id}
        return tiktoken.Encoding(
            self.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def document_encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes a whole document as token ids followed by `end_id`."""
        encoding = self.encoding()

        def encode(text: str) -> np.ndarray:
            window_ends = range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH)
            split_points = [
                end
                for end in window_ends
                if _is_one_run(text[end - _MAX_RUN_LENGTH : end])
            ]
            chunks = (
                text[start:end]
                for start, end in pairwise([0, *split_points, len(text)])
            )
            token_ids = [
                encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
                if chunk
            ]
            return np.concatenate([*token_ids, [self.end_id]]).astype(self.dtype)

        return encode


def _is_one_run(text: str) -> bool:
    return " " not in text or text.isspace()
