"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

The tree's leaves hold the rank of the pair that starts at each byte position
and its root the smallest rank, so each merge finds the leftmost smallest pair
and refreshes at most three leaves in logarithmic time. A long run without
white space therefore costs n log n steps instead of n squared.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.common import table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: How a text is cut into pieces before merging: contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces that a worker remembers before it starts anew, and the longest piece worth remembering.
MEMORY_PIECES, MEMORY_LENGTH = 1_500_000, 48

_NONE = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece: always merge the leftmost pair of smallest rank."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    get = ranks.get
    size = 1 << (n - 2).bit_length()
    leaves = [get(piece[i:i + 2], _NONE) for i in range(n - 1)]
    leaves += [_NONE] * (size - n + 1)
    levels = [leaves]
    while len(leaves) > 1:
        leaves = list(map(min, leaves[::2], leaves[1::2]))
        levels.append(leaves)
    top = leaves
    leaves, upper, down = levels[0], levels[1:], levels[-2::-1]
    end = list(range(1, n + 1))  # of the token that starts at a position
    before = list(range(-1, n))  # the start of the token before it
    while (least := top[0]) != _NONE:
        i = 0
        for level in down:
            i += i
            if level[i] != least:
                i += 1
        gone = end[i]
        end[i] = stop = end[gone]
        before[stop] = i
        leaves[i] = get(piece[i:end[stop]], _NONE) if stop < n else _NONE
        changed = [i]
        if gone < size:
            leaves[gone] = _NONE
            changed.append(gone)
        if i:
            left = before[i]
            leaves[left] = get(piece[left:stop], _NONE)
            changed.append(left)
        for at in changed:
            below = leaves
            for level in upper:
                at >>= 1
                a, b = below[at + at], below[at + at + 1]
                if b < a:
                    a = b
                if level[at] == a:
                    break
                level[at] = a
                below = level
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:end[i]]])
        i = end[i]
    return out


class ByteBPE:
    """An encoder and decoder for one table of ranks.

    Only the ranks and the pattern are pickled. As a broadcast value a coder
    lives as long as its worker process, so the pieces it remembers serve later
    tasks too.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.pattern = ranks, pattern
        self.pieces = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.memory: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks, self.pattern)

    def _piece(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode("utf-8", "replace"), self.ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= MEMORY_LENGTH:
            if len(self.memory) >= MEMORY_PIECES:
                self.memory.clear()
            self.memory[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        known, new = self.memory.get, self._piece
        return b"".join([known(p) or new(p) for p in self.pieces(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", id_col: str = "doc_id",
                 pattern: str = SPLIT_PATTERN, with_ids: bool = True) -> DataFrame:
    """Each document's ``token_ids`` (packed), their number, both digests and the decoded bytes' digest.

    The ids are the same as those of any byte-level BPE over these ranks,
    without special tokens: their names in a text are ordinary text. A null or
    empty text has no ids. Repeated rows stay repeated; other columns are not
    read. ``with_ids=False`` leaves the ids themselves out of the result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBPE(read_ranks(ranks_path), pattern))
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"))
    kind = rows.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", token_ids binary" if with_ids else ""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = shared.value
        for batch in batches:
            out = []
            for doc_id, text in zip(batch[id_col], batch["__text"], strict=True):
                ids = coder.encode(text or "")
                row = (doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest())
                out.append((*row, ids) if with_ids else row)
            columns = [id_col, "n_tokens", "ids_sha256", "decoded_sha256", *["token_ids"] * with_ids]
            yield pd.DataFrame(out, columns=columns)

    return rows.mapInPandas(run, schema)


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, for checking a tokenized copy against its source."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(table(spark, root, "documents"), os.path.join(folder, RANK_FILE), with_ids=False)
