"""Language identification with error-correcting output codes.

Every language gets a codeword of signs. One binary classifier per code
position predicts that position's sign from hashed character n-grams; the
language whose codeword lies nearest, by a loss weighted with each classifier's
reliability, is the prediction. A wrong classifier or two is outvoted by the
rest, and two codewords at nearly the same distance mark an ambiguous text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.common import bounded_sample, held_out, table

UNDETERMINED = "und"

#: Hashed counts for each n-gram length, and about how many labelled texts are learned from.
BUCKETS, SAMPLE_TEXTS = 2048, 4000

#: Difference in weighted loss, as a share of its range, under which two languages count as tied.
TIE_MARGIN = 0.01

_SLICE = 400_000


def _ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed letter 1-, 2- and 3-grams; signs, digits and spaces all read as one space."""
    out = np.zeros(3 * BUCKETS)
    for at in range(0, len(text), _SLICE):
        part = text[at:at + _SLICE + 2].lower()
        c = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        c = np.where((c < 97) | (c > 122) & (c < 192), np.uint32(0), c)
        c = c[np.concatenate(([True], (c[1:] != 0) | (c[:-1] != 0)))]
        one = c * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ (one[2:] >> np.uint32(11))) * np.uint32(0xC2B2AE35)
        for k, grams in enumerate((one, two, three)):
            out[k * BUCKETS:(k + 1) * BUCKETS] += np.bincount(grams >> np.uint32(21), minlength=BUCKETS)
    return out


def ngram_features(texts: list[str | None]) -> np.ndarray:
    """One row per text: square roots of the n-gram shares, so that length does not matter."""
    out = np.zeros((len(texts), 3 * BUCKETS), dtype=np.float32)
    for row, text in zip(out, texts, strict=True):
        if text:
            counts = _ngram_counts(text)
            row[:] = np.sqrt(counts / max(1.0, counts.sum()))
    return out


def codewords(n: int) -> np.ndarray:
    """One row of signs per class: all useful splits for up to six classes, else seeded random ones.

    With all splits, any two rows differ in more than half of the positions.
    """
    if n <= 6:
        splits = np.arange(2 ** max(0, n - 1) - 1)
        bits = [np.ones(len(splits))] + [(splits >> k & 1) * 2.0 - 1 for k in range(n - 1)]
        return np.array(bits[:n]).reshape(n, -1)
    width = 16 + 8 * int(np.ceil(np.log2(n)))
    tries = (np.random.default_rng(seed).choice((-1.0, 1.0), (n, width)) for seed in range(50))
    return min(tries, key=lambda m: np.max(m @ m.T - np.eye(n) * width * 2))


def fit_codes(x: np.ndarray, labels: list[str]) -> dict:
    """Ridge-regularised binary classifiers for all code positions at once, with a weight for each.

    ``x`` holds the :func:`ngram_features` of a text in each row.
    """
    languages = sorted(set(labels))
    code = codewords(len(languages))
    row = {language: i for i, language in enumerate(languages)}
    y = code[[row[label] for label in labels]]
    # Languages count alike however many texts they have.
    share = np.array([1 / labels.count(language) for language in languages])[[row[label] for label in labels]]
    root = np.sqrt(share * len(labels) / len(languages))[:, None]
    center = np.average(x, axis=0, weights=share).astype(np.float32)
    base = np.average(y, axis=0, weights=share)
    a = (x - center) * root.astype(np.float32)
    kernel = (a @ a.T).astype(np.float64)
    weights = a.T @ np.linalg.solve(kernel + 0.3 * np.eye(len(a)), root * (y - base))
    right = np.average(np.sign((x - center) @ weights + base) == y, axis=0, weights=share)
    trust = np.log((right + 0.01) / (1.01 - right)).clip(0.01)
    return {"languages": languages, "code": code, "weights": weights.astype(np.float32),
            "base": base - center @ weights, "trust": trust / trust.sum()}


def decode_codes(model: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest codeword's index, a score from 0 to 1, and whether the runner-up is about as near."""
    if len(model["languages"]) == 1:
        return np.zeros(len(x), dtype=int), np.ones(len(x)), np.zeros(len(x), dtype=bool)
    margins = (x @ model["weights"] + model["base"]).clip(-1, 1)
    loss = ((1 - margins[:, None, :] * model["code"][None]) / 2 * model["trust"]).sum(axis=2)
    best = loss.argmin(axis=1)
    near = np.exp(-12 * (loss - loss.min(axis=1, keepdims=True)))
    ordered = np.sort(loss, axis=1)
    return best, 1 / near.sum(axis=1), ordered[:, 1] - ordered[:, 0] < TIE_MARGIN


def fit_languages(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id",
                  sample_texts: int = SAMPLE_TEXTS) -> dict | None:
    """A model from about ``sample_texts`` whole texts, spread over the labels; None without labelled texts.

    The texts are counted where they are read. Their n-gram features, of one size
    however long a text is, go to the one task that fits, and only the small model
    comes back. Rows with a null text or label are not learned from.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("string").alias("label"),
                           F.col(key_col).alias("key")).filter("text IS NOT NULL AND label IS NOT NULL")

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([ngram_features([text]).tobytes() for text in texts], dtype=object)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["key", "x"], kind="stable")
        x = np.stack([np.frombuffer(row, dtype=np.float32) for row in pdf["x"]])
        return pd.DataFrame({"model": [pickle.dumps(fit_codes(x, list(pdf["label"])))]})

    sample = bounded_sample(rows, "key", sample_texts, "label").select("key", "label", features("text").alias("x"))
    found = sample.groupBy().applyInPandas(fit, "model binary").collect()
    return pickle.loads(found[0][0]) if found else None


def language_of(model: dict | None, text: Column) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``ambiguous`` for each text.

    A null text, a text without a letter and any text without a model are
    undetermined with score 0.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            names, scores, ties = [], [], []
            values = list(batch)
            for at in range(0, len(values), 256):
                part = [t if t and any(map(str.isalpha, t)) else None for t in values[at:at + 256]]
                known = np.array([t is not None for t in part]) & (model is not None)
                best, score, tie = np.zeros(len(part), dtype=int), np.zeros(len(part)), np.zeros(len(part), dtype=bool)
                if known.any():
                    x = ngram_features([t for t, k in zip(part, known, strict=True) if k])
                    best[known], score[known], tie[known] = decode_codes(model, x)
                names += [model["languages"][b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
                scores += list(score)
                ties += list(tie)
            yield pd.DataFrame({"lang_pred": names, "score": scores, "ambiguous": ties})

    return predict(text)


def identify_languages(docs: DataFrame, model: dict | None, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Each document's predicted language, its score and whether it is ambiguous; other columns are not read."""
    rows = docs.select(F.col(id_col), language_of(model, F.col(text_col).cast("string")).alias("__found"))
    return rows.select(id_col, "__found.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that are not held out."""
    docs = table(spark, root, "documents")
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
