"""Byte-level BPE tokenizers on executors."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level BPE splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=4)
def load(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a ``tokenizers`` JSON file, and each id's length in bytes.

    ``tiktoken`` gives the same ids several times faster where ids follow the order of
    merges, which is checked. Special tokens written out in a text are these tokens; pass
    ``allowed_special="all"`` when encoding.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    letters = _letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
    vocabulary = model["model"]["vocab"]
    if any(vocabulary["".join(m)] != i for i, m in enumerate(merges, 256)):
        raise ValueError(f"{path}: ids don't follow the order of merges")
    lengths = np.zeros(max(*ranks.values(), *special.values()) + 1, dtype=np.int64)
    for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
        lengths[i] = len(token)
    return tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special), lengths


def _letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
