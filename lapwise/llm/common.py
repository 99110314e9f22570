"""What the corpus operators share: table reads, stored intermediates, label samples and word hashing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.session import new_output_dir

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    It cuts the lineage like a checkpoint, computes the rows once, and lost
    executors only cost the tasks that read it. The folder stays until the
    shared folder is cleared.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def bounded_sample(df: DataFrame, key: str, rows: int, label: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by a hash of ``key``, or all of them if there are fewer.

    With ``label``, every label gets an equal part of the rows, as far as it has
    them; only each label's count reaches the driver, so labels must be classes,
    not free text. The hash makes the same choice on every run.
    """
    if label is None:
        rate = F.lit(int(min(1.0, rows / max(1, df.count())) * 1_000_000))
    else:
        counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
        rate = F.lit(0)
        for value, count in counts.items():
            share = int(min(1.0, rows / len(counts) / count) * 1_000_000)
            rate = F.when(F.col(label) == F.lit(value), share).otherwise(rate)
    return df.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < rate)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_SIGNS = _SPACE.copy()
_SIGNS[[b for b in range(128) if not chr(b).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(text: str, signs: bool = False) -> np.ndarray:
    """A 64-bit hash of each white-space-separated word, A-Z lower-cased, in text order.

    With ``signs``, ASCII signs separate words too. A word's hash is a polynomial
    over its bytes, read as the difference of two running sums, so the cost is a
    few array passes however long the text is.
    """
    return hashed_words(text.encode("utf-8", "surrogatepass"), signs)[0]


def hashed_words(text: bytes, signs: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The :func:`word_hashes` of UTF-8 text, and where each word starts and ends."""
    raw = _LOWER[np.frombuffer(text, dtype=np.uint8)]
    solid = np.concatenate(([False], ~(_SIGNS if signs else _SPACE)[raw], [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts, ends
    first = starts[0]
    raw, starts, ends = raw[first:ends[-1]], starts - first, ends - first
    # A byte weighs by its place in its word, so equal words weigh alike wherever they stand.
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    values = _BYTE_VALUES[raw] * _powers(int(place.max()) + 1)[place]
    running = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)))
    return mix(running[ends] - running[starts] + (ends - starts).astype(np.uint64)), starts + first, ends + first


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _MULTIPLIER, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_set(text: str, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        total = total * _MULTIPLIER + words[i:i + count]
    return np.unique(mix(total))
