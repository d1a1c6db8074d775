"""Byte-pair token ids for whole texts, computed inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's text is split before merging: contractions, letters, digits, signs, space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space from this length on are merged without the splitting pattern.
LONG_SPACE = 10_000
SPACES = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_SPACE},}}")


def read_vocabulary(path: str | None = None) -> bytes:
    """A byte-level vocabulary: a tokenizer's JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    It is read where the job is declared and travels with the tasks, so executors
    need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The merge table of ``vocabulary``; its special tokens keep their own ids wherever they stand."""
    tokenizer = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    byte_of = _printable_bytes()
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in tokenizer["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def document_ids(text: str | None, encoder: tiktoken.Encoding) -> np.ndarray:
    """The ids of a whole text (null: empty) as unsigned 32-bit numbers, then the end id 0."""
    text, ids, at = text or "", [], 0
    if len(text) >= LONG_SPACE:
        # The splitting pattern can't match endless white space, so such runs are merged on their own.
        for run in SPACES.finditer(text):
            # The last space belongs to a word after it.
            alone = run.end() == len(text) or text.startswith(tuple(encoder.special_tokens_set), run.end())
            end = run.end() if alone else run.end() - 1
            ids += [encoder.encode_to_numpy(text[at : run.start()], allowed_special="all"), encoder._encode_single_piece(text[run.start() : end])]
            at = end
    return np.concatenate([*ids, encoder.encode_to_numpy(text[at:], allowed_special="all"), [0]]).astype("<u4")


def _printable_bytes() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary, and its byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
