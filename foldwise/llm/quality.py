"""Text quality from compression: is a text shorter next to good or to bad writing?

Two zstandard dictionaries are built, one from texts labelled good and one from texts labelled bad.
A text is compressed with each; the normalised difference of the two sizes, with the sizes
themselves, is turned into a calibrated probability by a logistic fit on labelled texts that
neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import ship_package

LEVEL = 3


@dataclass
class CompressionClassifier:
    """Two dictionaries and the calibration; small and of bounded size, so it travels with tasks."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def features(self, texts: list[str]) -> np.ndarray:
        pair = self.__dict__.get("_compressors")
        if pair is None:
            pair = self.__dict__["_compressors"] = [_compressor(d) for d in (self.good, self.bad)]
        good, bad = pair
        rows = np.empty((len(texts), 6))
        for i, text in enumerate(texts):
            raw = text.encode("utf-8", "surrogatepass")
            n = len(raw) + 16
            g, b = len(good.compress(raw)), len(bad.compress(raw))
            gap = (b - g) / max(g, b)
            rows[i] = gap, g / n, b / n, np.log(n), np.log(n) * gap, (g / n) ** 2
        return rows

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is good."""
        x = (self.features(texts) - self.centre) / self.spread
        z = self.weights[0] + x @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=False,
        write_content_size=False, write_dict_id=False)


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(texts)[:size] or b" "


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a light ridge, by Newton steps that are halved until they gain.

    Whole steps can run away where the labels are nearly separable.
    """
    x = np.c_[np.ones(len(x)), x]
    w = np.zeros(x.shape[1])
    ridge = np.diag([0.0] + [1e-2] * (x.shape[1] - 1)) + np.eye(x.shape[1]) * 1e-6

    def loss(w):
        z = x @ w
        return (np.logaddexp(0, z) - y * z).sum() + w @ ridge @ w / 2

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        while np.abs(step).max() > 1e-8 and not loss(w + step) < loss(w):
            step /= 2
        w += step
        if np.abs(step).max() <= 1e-8:
            break
    return w


def fit_classifier(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
                   max_per_label: int = 4000, dictionary_bytes: int = 112_640) -> CompressionClassifier:
    """Fit on the texts of ``docs`` that ``labels`` marks (1 good, 0 bad; other labels are left out).

    At most ``max_per_label`` rows of each label are used, chosen by a hash of their id before any
    text is read, so the sample the caller receives is bounded whatever the size of the tables. Half
    of it builds the dictionaries and half calibrates; the calibration weighs both labels by their
    share of all labelled rows. Null texts are left out. With a label missing, every text scores as
    the other one, and 0.5 without any labels.
    """
    marked = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).filter("id is not null and label in (0, 1)")
    total = {r["label"]: r["n"] for r in marked.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chosen = [marked.filter(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(max_per_label) for v in (0, 1)]
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).filter("text is not null")
    # At most twice max_per_label rows, so they are sent to the texts.
    rows = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("id", "label", "text").collect()
    rows.sort(key=lambda r: (str(r["id"]), r["text"]))
    sample: dict[int, list[str]] = {}
    for value in (0, 1):
        sample[value] = [r["text"] for r in rows if r["label"] == value]
    if not sample[0] or not sample[1]:
        share = 0.0 if not sample[0] and not sample[1] else (30.0 if sample[1] else -30.0)
        flat = np.zeros(7)
        flat[0] = share
        return CompressionClassifier(b" ", b" ", np.zeros(6), np.ones(6), flat)
    raw = {k: [t.encode("utf-8", "surrogatepass") for t in v[::2]] for k, v in sample.items()}
    model = CompressionClassifier(
        _dictionary(raw[1], dictionary_bytes), _dictionary(raw[0], dictionary_bytes), np.zeros(6), np.ones(6),
        np.zeros(7))
    held = {k: v[1::2] or v for k, v in sample.items()}
    x = np.vstack([model.features(held[k]) for k in (0, 1)])
    y = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    model.centre, model.spread = x.mean(0), x.std(0) + 1e-9
    weights = _logistic((x - model.centre) / model.spread, y)
    weights[0] += np.log(total[1] / total[0]) - np.log(len(held[1]) / len(held[0]))
    model.weights = weights
    return model


def quality_score(docs: DataFrame, model: CompressionClassifier, text: str = "text") -> Column:
    """A column with the probability that each text is good; a null text is scored as an empty one."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([t or "" for t in texts]))

    return scored(docs[text])
