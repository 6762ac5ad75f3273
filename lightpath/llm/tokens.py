"""Byte-level BPE token ids."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Splits text as the vocabulary's own pre-tokenizer does.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

# Tokens of the vocabulary that the byte pairs do not build; where a text holds one, it is that single token.
SPECIAL = {"<|endoftext|>": 50256}

# White space as the pattern above understands it.  A run of it before a word ends one character before the word,
# so texts can be cut there; the tokenizer refuses runs of about a million.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_GAP = re.compile(rf"(?<![{_SPACE}])[{_SPACE}]{{10000,}}(?=[^{_SPACE}])(?!<\|endoftext\|>)")


@cache
def tokenizer(path: str) -> tiktoken.Encoding:
    """The vocabulary at ``path``, loaded once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(text: str, path: str) -> np.ndarray:
    """Ids of ``text`` as little-endian unsigned 32-bit numbers."""
    cuts = [0, *(gap.end() - 1 for gap in _LONG_GAP.finditer(text)), len(text)]
    ids = [tokenizer(path).encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip(cuts, cuts[1:])]
    return np.concatenate(ids).astype("<u4", copy=False)


def default_ranks() -> str:
    """The ranks file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
