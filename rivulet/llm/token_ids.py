"""Token ids of texts from a public tokenizer file.

Most files describe a byte-level BPE. :mod:`tiktoken` encodes by the rank of joined
tokens, twice as fast as :mod:`tokenizers` by its list of merges. Both give the same
ids if every token, encoded with the tokens ranked before it, ends in the two parts
that the file merges; that is checked once per file. Other files, and texts that spell
out an added token, are left to :mod:`tokenizers`.
"""

from __future__ import annotations

import json
import os
from typing import NamedTuple

import numpy as np

#: How a byte-level BPE cuts texts before it merges.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Tokenizer(NamedTuple):
    """A tokenizer file: its text, its added tokens, and the rank of every token,
    which is its id, or nothing if ranks don't decide."""

    definition: str
    added: list[str]
    ranks: dict[bytes, int] | None


def read_tokenizer(path: str | None = None) -> Tokenizer:
    """The tokenizer of a file, to be sent along with a job.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    parsed = json.loads(definition)
    return Tokenizer(definition, [t["content"] for t in parsed.get("added_tokens") or []], _ranks(parsed))


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible
    Latin-1 characters for themselves, those from 256 on for the rest in turn."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def _ranks(parsed: dict) -> dict[bytes, int] | None:
    model, cut = parsed["model"], parsed.get("pre_tokenizer") or {}
    plain = model.get("type") == "BPE" and not any(
        model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
    )
    by_words = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
    if not plain or not by_words or parsed.get("normalizer"):
        return None
    letters = _byte_letters()
    if not all(letters.keys() >= {*token} for token in model["vocab"]):
        return None
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items()}
    last = -1
    for merge in model["merges"]:
        pair = [bytes(map(letters.__getitem__, part)) for part in (merge.split(" ") if isinstance(merge, str) else merge)]
        rank = ranks.get(b"".join(pair), -1)
        if rank <= last or _parts(b"".join(pair), rank, ranks) != pair:
            return None
        last = rank
    return ranks


def _parts(token: bytes, below: int, ranks: dict[bytes, int]) -> list[bytes]:
    """``token`` encoded with the tokens ranked ``below`` a limit."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while True:
        joined = [(ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        rank, i = min(joined, default=(below, 0))
        if rank >= below:
            return parts
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


class TokenIds:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, tokenizer: Tokenizer):
        self._added, self._by_rank, self._definition, self._exact = tokenizer.added, None, tokenizer.definition, None
        if tokenizer.ranks:
            import tiktoken

            self._by_rank = tiktoken.Encoding(
                "by_rank", pat_str=WORDS, mergeable_ranks=tokenizer.ranks, special_tokens={}
            )

    def encode(self, text: str) -> bytes:
        if self._by_rank and not any(token in text for token in self._added):
            return self._by_rank.encode_to_numpy(text).astype("<u4", copy=False).tobytes()
        if self._exact is None:
            import tokenizers

            self._exact = tokenizers.Tokenizer.from_str(self._definition)
            self._exact.no_truncation()
            self._exact.no_padding()
        return np.asarray(self._exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
