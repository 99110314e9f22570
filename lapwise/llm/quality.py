"""Text quality from gradient-boosted trees over document statistics.

Each text is summed up in a few statistics of its bytes, words and lines. Trees
are grown on histograms of these, one after another, each on the errors of the
sum so far. A fitted model is four arrays over complete binary trees, so scoring
walks all rows down all trees with array look-ups.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.common import bounded_sample, held_out, table, word_hashes

STATISTICS = ("log_bytes", "log_words", "bytes_per_word", "upper", "digits", "stops", "exclamations", "bars",
              "other_signs", "repeated_words", "distinct_words", "log_lines", "repeated_lines", "top_word")

#: About how many labelled documents are learned from, and the score from which a document is good enough.
SAMPLE_DOCUMENTS, KEEP_FROM = 20_000, 0.3

TREES, DEPTH, BINS, RATE, PENALTY = 60, 4, 64, 0.15, 2.0


def text_statistics(text: str | None) -> list[float]:
    """The :data:`STATISTICS` of a whole text; all zero if it is null or has no words."""
    words = word_hashes(text or "")
    if not len(words):
        return [0.0] * len(STATISTICS)
    raw = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    solid = max(1, int(counts.sum() - counts[9:14].sum() - counts[32]))
    signs = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    stops = counts[[44, 46, 58, 59, 63]].sum()
    lines = raw.split(b"\n")
    _, each = np.unique(words, return_counts=True)
    return [np.log1p(len(raw)), np.log1p(len(words)), solid / len(words), counts[65:91].sum() / solid,
            counts[48:58].sum() / solid, stops / len(words), counts[33] / len(words), counts[124] / len(words),
            (signs - stops - counts[33] - counts[124]) / solid, float(np.mean(words[1:] == words[:-1])) if len(words) > 1 else 0.0,
            len(each) / len(words), np.log1p(len(lines)), 1 - len(set(lines)) / len(lines), each.max() / len(words)]


def _grow(binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """One complete tree: split feature, split bin and value of every node, root first."""
    nodes = 2 ** (DEPTH + 1) - 1
    feature, cut, value = np.zeros(nodes, dtype=int), np.full(nodes, BINS), np.zeros(nodes)
    at = np.zeros(len(binned), dtype=int)
    for node in range(nodes):
        rows = np.flatnonzero(at == node)
        g, h = gradient[rows], hessian[rows]
        value[node] = g.sum() / (h.sum() + PENALTY)
        if node >= nodes // 2 or len(rows) < 2 * least:
            at[rows] = 2 * node + 1  # an unsplit node sends its rows left; that child's value is its own
            continue
        best = 1e-6
        for f in range(binned.shape[1]):
            sums = [np.bincount(binned[rows, f], weights=w, minlength=BINS).cumsum()[:-1] for w in (g, h)]
            count = np.bincount(binned[rows, f], minlength=BINS).cumsum()[:-1]
            gain = (sums[0] ** 2 / (sums[1] + PENALTY) + (g.sum() - sums[0]) ** 2 / (h.sum() - sums[1] + PENALTY)
                    - g.sum() ** 2 / (h.sum() + PENALTY))
            gain[(count < least) | (len(rows) - count < least)] = 0
            if gain.max() > best:
                best, feature[node], cut[node] = gain.max(), f, int(gain.argmax())
        at[rows] = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
    return feature, cut, value


def fit_trees(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray | float]:
    """Boosted trees for the log odds of ``y``, as flat arrays."""
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.column_stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)])
    prior = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(prior / (1 - prior)))
    odds, trees = np.full(len(y), start), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-odds))
        feature, cut, value = _grow(binned, y - p, p * (1 - p), max(2, min(20, len(y) // 50)))
        limit = np.array([edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut, strict=True)])
        trees.append((feature, limit, value * RATE))
        odds += _walk(*(a[None] for a in trees[-1]), x)
    return {"start": start} | {k: np.array(a) for k, a in zip(("feature", "limit", "value"), zip(*trees, strict=True), strict=True)}


def _walk(feature: np.ndarray, limit: np.ndarray, value: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The sum over all trees of the leaf value that each row ends in."""
    tree, row = np.arange(len(feature))[None], np.arange(len(x))[:, None]
    node, found = np.zeros((len(x), len(feature)), dtype=int), value[:, 0][None].repeat(len(x), axis=0)
    for _ in range(DEPTH):
        split = limit[tree, node]
        node = 2 * node + 1 + (x[row, feature[tree, node]] > split)
        found = np.where(np.isinf(split), found, value[tree, node])
    return found.sum(axis=1)


def score_rows(model: dict, x: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row of statistics."""
    odds = _walk(model["feature"], model["limit"], model["value"], x)
    return 1 / (1 + np.exp(-(odds + model["start"])))


def fit_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                label_col: str = "quality", sample: int = SAMPLE_DOCUMENTS) -> dict | None:
    """A model from about ``sample`` labelled documents; None if there are none.

    Rows with a null label are not learned from. The sample's ids are few
    enough to broadcast, and its statistics are fitted in one task.
    """
    marked = labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("label")).filter("label IS NOT NULL")
    few = bounded_sample(marked, "key", sample)
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "label": batch["label"], "x": [text_statistics(t) for t in batch["text"]]})

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["key", "label"], kind="stable")
        return pd.DataFrame({"model": [pickle.dumps(fit_trees(np.array(pdf["x"].tolist()), pdf["label"].to_numpy(float)))]})

    kind = rows.schema["key"].dataType.simpleString()
    measured = rows.join(F.broadcast(few), "key").mapInPandas(measure, f"key {kind}, label int, x array<double>")
    found = measured.groupBy().applyInPandas(fit, "model binary").collect()
    return pickle.loads(found[0][0]) if found else None


def quality_of(model: dict | None, text: Column) -> Column:
    """Each text's quality score from 0 to 1; 0.5 for all without a model."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            if model is None or not len(batch):
                yield pd.Series(np.full(len(batch), 0.5))
            else:
                yield pd.Series(score_rows(model, np.array([text_statistics(t) for t in batch])))

    return score(text)


def score_quality(docs: DataFrame, model: dict | None, text_col: str = "text", id_col: str = "doc_id",
                  keep_from: float = KEEP_FROM) -> DataFrame:
    """Each document's ``score`` and whether it is ``predicted`` good (1) or not (0).

    Null and empty texts are scored like any other, from all-zero statistics.
    Repeated rows stay repeated; other columns are not read.
    """
    rows = docs.select(F.col(id_col), quality_of(model, F.col(text_col).cast("string")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned from the labelled documents that are not held out."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = fit_quality(docs, labels.filter(~held_out(F.col("doc_id"))))
    found = score_quality(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
