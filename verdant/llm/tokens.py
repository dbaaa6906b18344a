"""Token ids of whole texts by a byte-level BPE vocabulary file, for use inside tasks."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level BPE parts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer runs of blanks are merged apart from the words: the pattern would go back over each of them.
_LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def _byte_of_character() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def encoder(path: str, special: bool = True) -> Callable[[str], np.ndarray]:
    """The function from text to token ids of a vocabulary file in JSON.

    With ``special``, the name of a special token inside a text gives that token, as
    the vocabulary's own tokenizer does it; otherwise it is ordinary text.
    """
    words, blanks, names = encoding(path), _encoding(path, r"(?s:.+)"), _special_tokens(path)
    split = re.compile("(" + "|".join(map(re.escape, names)) + ")") if special and names else None

    def ordinary(text: str) -> list[np.ndarray]:
        found, start = [], 0
        for run in _LONG_BLANKS.finditer(text):
            # the last blank before a word belongs to what follows
            end = run.end() - (run.end() < len(text))
            found += [words.encode_to_numpy(text[start:run.start()]), blanks.encode_to_numpy(text[run.start():end])]
            start = end
        return [*found, words.encode_to_numpy(text[start:])]

    def encode(text: str) -> np.ndarray:
        parts = split.split(text) if split and any(name in text for name in names) else [text]
        found = [ids for part in parts
                 for ids in ([np.array([names[part]])] if split and part in names else ordinary(part))]
        return found[0] if len(found) == 1 else np.concatenate(found).astype(np.uint32)

    return encode


def _stored(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


@lru_cache(maxsize=4)
def _special_tokens(path: str) -> dict[str, int]:
    return {t["content"]: t["id"] for t in _stored(path).get("added_tokens", [])}


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each token id of a vocabulary file in JSON."""
    byte, special = _byte_of_character(), _special_tokens(path)
    return [token.encode() if token in special else bytes(map(byte.__getitem__, token))
            for token, _ in sorted(_stored(path)["model"]["vocab"].items(), key=lambda entry: entry[1])]


def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a vocabulary file in JSON; names of special tokens are ordinary text."""
    return _encoding(path, PATTERN)


@lru_cache(maxsize=8)
def _encoding(path: str, pattern: str) -> tiktoken.Encoding:
    """Merges are applied in the order of the ids, as such vocabularies number them."""
    special = set(_special_tokens(path).values())
    ranks = {token: i for i, token in enumerate(token_bytes(path)) if i not in special}
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
