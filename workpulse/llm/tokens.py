"""Token ids by the byte-level tokenizer that a ``tokenizers`` file describes."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level tokenizers.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Encodes texts to the same ids as ``Tokenizer.from_file(path)`` without added special tokens.

    The vocabulary comes from the file; tiktoken applies its merges about five
    times as fast.  Special tokens written out in a text get their own id.
    """

    def __init__(self, path: str):
        self._path = path
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items()
                 if token not in special}
        self._encoding = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids as unsigned 32-bit integers; a null or empty text has none."""
        try:
            return self._encoding.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:  # white space of over a million characters in a row
            return np.array(Tokenizer.from_file(self._path).encode(text, add_special_tokens=False).ids, np.uint32)
