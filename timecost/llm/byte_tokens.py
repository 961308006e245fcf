"""Byte-level BPE token ids of whole texts, encoding each distinct word of a slice once."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from timecost.llm.words import SPACES, Texts, runs

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space beyond ASCII; next to ASCII spaces it ties a word to its neighbour.
_WIDE_SPACES = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


@lru_cache(maxsize=2)
def load(path: str):
    """The encoder for a rank file, and the byte length of each id."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    lengths = np.zeros(len(ranks) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    lengths[len(ranks)] = len(END_OF_TEXT)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}), lengths


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_slice(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after the other, and how many each text has.

    A piece is a run of white space with the word behind it.  The split pattern never looks past a piece, so
    equal pieces have equal ids wherever they stand.
    """
    encoder, lengths = load(path)
    texts = Texts.of(column)
    space = SPACES[texts.data]
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[texts.offsets[:-1][texts.offsets[:-1] < len(opens)]] = True
    starts = np.flatnonzero(opens)
    bounds = np.append(starts, len(opens)).astype(np.int32)
    coded = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(texts.data))).dictionary_encode()
    codes, pieces = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    first = np.searchsorted(starts, texts.offsets)

    # Pieces with white space in front and a word behind can be encoded in one go.
    head = np.full(len(pieces), -1, np.int64)
    head[codes[::-1]] = np.arange(len(codes))[::-1]
    joinable = space[starts[head]] & ~space[bounds[1:][head] - 1] if len(head) else np.empty(0, bool)
    joined = encoder.encode_to_numpy("".join(pieces.filter(pa.array(joinable)).to_pylist()), allowed_special="all").astype(np.int64)
    size = (bounds[1:] - bounds[:-1])[head].astype(np.int64)
    ends = np.searchsorted(np.cumsum(lengths[joined]), np.cumsum(size[joinable])) + 1
    n_ids = np.zeros(len(pieces), np.int64)
    n_ids[joinable] = np.diff(np.concatenate([[0], ends]))
    at = np.zeros(len(pieces), np.int64)
    at[joinable] = ends - n_ids[joinable]
    alone = [encoder.encode(p, allowed_special="all") for p in pieces.filter(pa.array(~joinable)).to_pylist()]
    n_ids[~joinable] = [len(x) for x in alone]
    at[~joinable] = len(joined) + np.cumsum(n_ids[~joinable]) - n_ids[~joinable]
    table = np.concatenate([joined, np.array([i for x in alone for i in x], np.int64)])

    n = n_ids[codes]
    ids = table[np.repeat(at[codes], n) + runs(n)].astype(np.uint32)
    total = np.concatenate([[0], np.cumsum(n)])
    counts = total[first[1:]] - total[first[:-1]]

    wide = np.flatnonzero(pc.match_substring_regex(pieces, _WIDE_SPACES).to_numpy(zero_copy_only=False))
    if len(wide):
        row = np.unique(np.searchsorted(first, np.flatnonzero(np.isin(codes, wide)), side="right") - 1)
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for i in row.tolist():
            parts[i] = encoder.encode_to_numpy(column[i].as_py(), allowed_special="all").astype(np.uint32)
            counts[i] = len(parts[i])
        ids = np.concatenate(parts)
    return ids, counts
