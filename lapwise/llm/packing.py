"""Packing tokenized examples into training sequences under several limits at once.

A sequence may hold so many tokens, segments and loss-bearing tokens. Every task
keeps some hundred examples waiting and gives the open sequence the one whose
demands, as shares of the limits, have the largest dot product with what the
sequence still has free. What no whole example fits is filled with the start of
a long one, so sequences are full and most examples stay whole.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.common import hashed_words, table

TOKENIZER_FILE = "word_bpe_49k.json"

#: Limits of one sequence, the id that ends every example, and the examples that wait in a task.
MAX_TOKENS, MAX_SEGMENTS, MAX_LOSS_TOKENS, END_ID, WAITING = 2048, 256, 2048, 1, 512

#: Token ids that a worker remembers before it starts anew, and the bytes of text that it looks up at once.
MEMORY_IDS, PIECE_BYTES = 8_000_000, 1 << 20

_SPACE = re.compile(rb"[ \t-\r]")

#: Words of Latin letters without combining marks, digits and signs: their normal form is their lower case.
_PLAIN_WORD = re.compile("[!-~\u00a1-\u024f]+")


class IdTable:
    """Token ids of words in a few arrays, sorted by the words' 64-bit hashes.

    A million words take little memory so, and many are found at once.
    """

    def __init__(self) -> None:
        self.known, self.ids = np.empty(0, dtype=np.uint64), np.empty(0, dtype="<u4")
        self.start, self.size = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def add(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Adds words that are not known yet: how many ids each has, and the ids of all in a row."""
        known = np.concatenate((self.known, hashes))
        order = np.argsort(known, kind="stable")
        self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(sizes) - sizes))[order]
        self.known, self.size = known[order], np.concatenate((self.size, sizes))[order]
        self.ids = np.concatenate((self.ids, ids))

    def find(self, words: np.ndarray, word_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of ``words[word_of]``, and all their ids in a row."""
        at = np.searchsorted(self.known, words)[word_of]
        sizes = self.size[at]
        return sizes, self.ids[np.repeat(self.start[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space, each new word once.

    The tokenizer splits words by a pattern, and a mark on the last token of each
    part tells where it ends. Parts of plain words are therefore encoded many in a
    row and told apart afterwards.

    Only the definition is pickled. As a broadcast value an encoder lives as long
    as its worker process, so the words it remembers serve later tasks too.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.tokenizer, self.words, self.parts = None, IdTable(), IdTable()

    def __reduce__(self) -> tuple:
        return type(self), (self.definition,)

    def _load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.plain = Tokenizer.from_str(self.definition), Tokenizer.from_str(self.definition)
        self.tokenizer.encode_special_tokens = self.plain.encode_special_tokens = True
        # Plain words come in normal form, and their parts separated by spaces.
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(False, use_regex=False)])
        rules = json.loads(self.definition)
        self.part = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        mark, vocabulary = rules["model"]["end_of_word_suffix"], self.plain.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if self.tokenizer is None:
            self._load()
        raws = [t.encode("utf-8", "replace") for t in texts]
        whole, ends = b" ".join(raws), np.cumsum([len(r) + 1 for r in raws])
        sizes, found, at = np.zeros(len(texts), dtype=np.int64), [], 0
        while at < len(whole):
            space = _SPACE.search(whole, at + PIECE_BYTES)
            stop = space.start() if space else len(whole)
            starts, tokens, ids = self._encode_piece(whole[at:stop])
            sizes += np.bincount(np.searchsorted(ends, starts + at, side="right"), tokens, len(texts)).astype(np.int64)
            found.append(ids.tobytes())
            at = stop
        packed, cuts = b"".join(found), (4 * np.cumsum(sizes)).tolist()
        return [packed[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def _encode_piece(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word starts, how many tokens it has, and the ids of all words in a row."""
        if len(self.words.ids) > MEMORY_IDS:
            self.words, self.parts = IdTable(), IdTable()
        hashes, starts, ends = hashed_words(text)
        words, first, word_of = np.unique(hashes, return_index=True, return_inverse=True)
        new = first[~np.isin(words, self.words.known, assume_unique=True)]
        if len(new):
            text = text.lower()
            texts = [text[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            plain = np.array([_PLAIN_WORD.fullmatch(t) is not None for t in texts])
            self.words.add(hashes[new[plain]], *self._encode_plain([t for t, p in zip(texts, plain, strict=True) if p]))
            encoded = self.tokenizer.encode_batch_fast([t for t, p in zip(texts, plain, strict=True) if not p], add_special_tokens=False)
            self.words.add(hashes[new[~plain]], *_joined([e.ids for e in encoded]))
        return starts, *self.words.find(words, word_of)

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each plain word has, and all ids in a row; only parts never met before are encoded."""
        text = self.part.sub(r"\g<0> ", "\n".join(words).lower()).encode()
        hashes, starts, ends = hashed_words(text)
        parts, first, part_of = np.unique(hashes, return_index=True, return_inverse=True)
        new = first[~np.isin(parts, self.parts.known, assume_unique=True)]
        if len(new):
            texts = [text[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            rows = self.plain.encode_batch_fast([" ".join(texts[i:i + 50]) for i in range(0, len(texts), 50)], add_special_tokens=False)
            _, ids = _joined([e.ids for e in rows])
            self.parts.add(hashes[new], np.diff(np.flatnonzero(self.ends[ids]), prepend=-1), ids)
        sizes, ids = self.parts.find(parts, part_of)
        lines = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10)
        return np.bincount(np.searchsorted(lines, starts), sizes, len(words)).astype(np.int64), ids


def _joined(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The length of each row, and all rows as one."""
    sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    return sizes, np.fromiter(chain.from_iterable(rows), dtype="<u4", count=int(sizes.sum()))


class Packer:
    """Places examples, given as ``(key, tokens, free)``, where the first ``free`` tokens bear no loss.

    Placements come as ``(key, start, length, sequence, offset)``.
    """

    def __init__(self, tokens: int, segments: int, loss: int, cut: bool, waiting: int) -> None:
        self.limits, self.cut, self.waiting = np.array([tokens, segments, loss], dtype=float), cut, waiting
        self.keys: list = []
        self.spans = np.zeros((0, 3), dtype=np.int64)  # start, end and loss-free tokens of what waits
        self.sequence, self.left, self.open = 0, self.limits.copy(), []

    def add(self, keys: list, spans: np.ndarray) -> Iterator[tuple]:
        self.keys += keys
        self.spans = np.vstack((self.spans, spans))
        while len(self.keys) > self.waiting:
            yield from self._place()

    def finish(self) -> Iterator[tuple]:
        while self.keys:
            yield from self._place()
        yield from self._close()

    def _place(self) -> Iterator[tuple]:
        start, end, free = self.spans[:self.waiting].T
        need = np.column_stack((end - start, np.ones(len(start)), end - np.maximum(start, free)))
        need[:, 2] = np.maximum(need[:, 2], 0)
        fits = (need <= self.left).all(axis=1)
        if fits.any():
            at = int(np.argmax(np.where(fits, (need / self.limits) @ (self.left / self.limits), -1)))
            yield from self._put(at, int(end[at]))
        elif self.cut and self.left[1] >= 1:
            # The longest start of a waiting example that the tokens and the loss-bearing tokens leave room for.
            room = np.minimum(np.minimum(start + self.left[0], np.maximum(start, free) + self.left[2]), end) - start
            at = int(np.lexsort((-(end - start), -room))[0])
            if room[at] < 1:
                yield from self._close()
            else:
                yield from self._put(at, int(start[at] + room[at]))
        elif self.open:
            yield from self._close()
        else:
            raise ValueError(f"example {self.keys[int(np.argmax(~fits))]!r} is over the limits of a sequence")

    def _put(self, at: int, end: int) -> Iterator[tuple]:
        start, stop, free = self.spans[at]
        self.open.append((self.keys[at], int(start), end - int(start)))
        self.left -= (end - start, 1, max(0, end - max(start, free)))
        if end < stop:
            self.spans[at, 0] = end
        else:
            self.keys[at] = self.keys[min(len(self.keys), self.waiting) - 1]
            self.spans[at] = self.spans[min(len(self.keys), self.waiting) - 1]
            del self.keys[min(len(self.keys), self.waiting) - 1]
            self.spans = np.delete(self.spans, min(len(self.spans), self.waiting) - 1, axis=0)
        if self.left[0] < 1:
            yield from self._close()

    def _close(self) -> Iterator[tuple]:
        """Ends the open sequence; one that is not full is cut into lengths that need no padding, if cutting is allowed."""
        size = sum(length for _, _, length in self.open)
        full = int(self.limits[0])
        room = full if size == full or not self.cut else 1 << max(0, size.bit_length() - 1)
        offset = 0
        for key, start, length in self.open:
            while length:
                part = min(length, room - offset)
                yield key, start, part, self.sequence, offset
                start, length, offset, size = start + part, length - part, offset + part, size - part
                if offset == room and size:
                    self.sequence += 1
                    offset, room = 0, 1 << (size.bit_length() - 1)
        self.sequence += bool(self.open)
        self.left, self.open = self.limits.copy(), []


def pack_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", id_col: str = "doc_id",
               prompt_col: str | None = None, max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS,
               max_loss_tokens: int = MAX_LOSS_TOKENS, cut: bool = True, end_id: int = END_ID,
               waiting: int = WAITING, with_ids: bool = True) -> DataFrame:
    """One row per piece: where it lies in its example and in its sequence, and its token ids.

    An example is its prompt, if ``prompt_col`` names one, its text and
    ``end_id``; prompt tokens bear no loss. A null or empty text is the end id
    alone. Sequences are meant to be padded to ``max_tokens`` unless their length
    is a power of two; with ``cut``, no sequence needs padding. Without it,
    examples stay whole, and one over the limits is an error. Each task packs the
    rows it reads, so nothing is shuffled. Repeated rows are packed each time;
    other columns are not read. ``with_ids=False`` leaves out the ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(file.read()))
    prompt = F.col(prompt_col).cast("string") if prompt_col else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), prompt.alias("prompt"), F.col(text_col).cast("string").alias("text"))
    schema = (f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, start long, length long, ids_crc32 long, "
              "doc_tokens long, sequence_id long, offset long")
    columns = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if with_ids:
        schema, columns = schema + ", token_ids binary", [*columns, "token_ids"]
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared.value
        packer = Packer(max_tokens, max_segments, max_loss_tokens, cut, waiting)
        first, held, row = TaskContext.get().partitionId() << 36, {}, 0

        def rows_of(placed: Iterator[tuple]) -> Iterator[tuple]:
            for key, start, length, sequence, offset in placed:
                example = held[key]
                ids = example[1][4 * start:4 * (start + length)]
                found = (example[0], start, length, zlib.crc32(ids), len(example[1]) // 4, first + sequence, offset)
                example[2] -= length
                if not example[2]:
                    del held[key]
                yield (*found, ids) if with_ids else found

        for batch in batches:
            for at in range(0, len(batch), waiting):
                part = batch.iloc[at:at + waiting]
                texts = encoder.encode([t or "" for t in part["text"]])
                free = [0] * len(part)
                if prompt_col:
                    prompts = encoder.encode([t or "" for t in part["prompt"]])
                    texts, free = [p + t for p, t in zip(prompts, texts, strict=True)], [len(p) // 4 for p in prompts]
                keys = list(range(row, row + len(part)))
                row += len(part)
                held.update((k, [i, t + end, len(t) // 4 + 1]) for k, i, t in zip(keys, part["id"], texts, strict=True))
                spans = np.array([(0, len(t) // 4 + 1, f) for t, f in zip(texts, free, strict=True)], dtype=np.int64)
                yield pd.DataFrame(list(rows_of(packer.add(keys, spans))), columns=columns)
        yield pd.DataFrame(list(rows_of(packer.finish())), columns=columns)

    return rows.mapInPandas(run, schema)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of full training sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_texts(table(spark, root, "documents"), path, with_ids=False)
