"""Language identification with a convolutional network over bytes.

The network reads windows of WINDOW bytes: bytes become short vectors, filters
of several widths slide over them, each filter keeps its highest answer, and a
softmax turns the answers into language probabilities.  It is trained in numpy
on a bounded sample of labelled texts and applied to all windows of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.memory import giving_back
from crashlens.llm.tables import read
from crashlens.llm.words import slices, text_bytes

WINDOW = 256
BYTE_DIMS = 8
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
#: Labelled texts of each language that training reads at most, about.
TRAIN_TEXTS = 1500
EPOCHS = 4
UNDETERMINED = "und"


class ByteNetwork:
    """A byte convolutional network; `languages` are its classes."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        widest, n = max(WIDTHS), FILTERS * len(WIDTHS)
        self.languages = languages
        self.reach = np.zeros((widest * BYTE_DIMS, n), np.float32)  # filters narrower than the widest see less
        for i, width in enumerate(WIDTHS):
            self.reach[: width * BYTE_DIMS, i * FILTERS : (i + 1) * FILTERS] = 1
        self.weights = {
            "byte": rng.normal(0, 0.5, (256, BYTE_DIMS)),
            "filter": rng.normal(0, 0.2, self.reach.shape) * self.reach,
            "filter_bias": np.zeros(n),
            "out": rng.normal(0, 0.2, (n, len(languages))),
            "out_bias": np.zeros(len(languages)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        widest = max(WIDTHS)
        vectors = np.ascontiguousarray(self.weights["byte"][windows])
        a, b, c = vectors.strides
        shape = (len(windows), windows.shape[1] - widest + 1, widest * BYTE_DIMS)
        return np.ascontiguousarray(np.lib.stride_tricks.as_strided(vectors, shape, (a, b, c)))

    def _answers(self, patches: np.ndarray) -> np.ndarray:
        n, places, size = patches.shape
        return (patches.reshape(-1, size) @ self.weights["filter"]).reshape(n, places, -1)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.weights["out"] + self.weights["out_bias"]
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window of bytes."""
        out = [np.zeros((0, len(self.languages)), np.float32)]
        for i in range(0, len(windows), 128):
            answers = self._answers(self._patches(windows[i : i + 128]))
            out.append(self._softmax(answers.max(axis=1) + self.weights["filter_bias"]))
        return np.concatenate(out)

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 7) -> None:
        """Fit by Adam on cross-entropy."""
        rng = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        w, step = self.weights, 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), 64):
                x, y = windows[order[i : i + 64]], labels[order[i : i + 64]]
                patches = self._patches(x)
                answers = self._answers(patches)
                at = answers.argmax(axis=1)
                pooled = np.take_along_axis(answers, at[:, None], 1)[:, 0] + w["filter_bias"]
                error = self._softmax(pooled)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ w["out"].T) * (pooled > 0)
                seen = patches[np.arange(len(y))[:, None], at]  # the patch that each filter answered to
                slopes = {
                    "out": np.maximum(pooled, 0).T @ error,
                    "out_bias": error.sum(axis=0),
                    "filter_bias": back.sum(axis=0),
                    "filter": np.einsum("nf,nfs->sf", back, seen) * self.reach,
                    "byte": np.zeros_like(w["byte"]),
                }
                to_bytes = back[:, :, None] * w["filter"].T[None]
                for k in range(max(WIDTHS)):
                    read_ = np.take_along_axis(x, at + k, 1)
                    np.add.at(slopes["byte"], read_, to_bytes[:, :, k * BYTE_DIMS : (k + 1) * BYTE_DIMS])
                step += 1
                for k, slope in slopes.items():
                    m, v = moments[k]
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    w[k] -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def byte_windows(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows, the last one filled with zeros: windows, text of each, bytes in each."""
    sizes = np.diff(offsets)
    n = np.maximum(1, -(-sizes // WINDOW))
    text = np.repeat(np.arange(len(sizes)), n)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * WINDOW
    filled = np.minimum(WINDOW, sizes[text] - start)
    padded = np.append(raw, np.zeros(WINDOW, np.uint8))
    windows = padded[(offsets[text] + start)[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW) >= filled[:, None]] = 0
    return windows, text, filled


def train_language_model(labelled: DataFrame) -> ByteNetwork | None:
    """Learn from rows (id, text, lang); about TRAIN_TEXTS texts of each language are read, chosen by a hash of the id.

    Rows without a language or a letter are left out; without any row there is no model.
    """
    rows = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, TRAIN_TEXTS / n))])
    dice = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = F.pmod(F.xxhash64("id", F.lit("place")), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)
    picked = rows.where(dice < share[F.col("lang")]).select(
        "id", "lang", F.lower(F.substring("text", (place + 1).cast("int"), F.lit(WINDOW))).alias("text")
    )
    got = sorted((r["id"], r["lang"], r["text"]) for r in picked.collect())
    languages = sorted({x[1] for x in got})
    raw, offsets = text_bytes(pa.array([x[2] for x in got], pa.string()))
    windows, text, _ = byte_windows(raw, offsets)
    labels = np.array([languages.index(x[1]) for x in got])[text]
    # Show every language equally often.
    most = np.bincount(labels).max()
    rows_ = np.concatenate([np.resize(np.flatnonzero(labels == k), most) for k in range(len(languages))])
    model = ByteNetwork(languages)
    model.train(windows[rows_], labels[rows_])
    return model


def predict_language(model: ByteNetwork | None, text: Column) -> Column:
    """A struct of `lang` and `score` (0 to 1) for a text; UNDETERMINED and 0 where it is null or has no letter."""
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    def of_batch(texts: pa.Array) -> pa.Array:
        raw, offsets = text_bytes(texts)
        names, scores = [], []
        for i, j in slices(offsets):
            windows, text, filled = byte_windows(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            each = model.probabilities(windows) * np.maximum(filled, 1)[:, None]
            total = np.stack([np.bincount(text, each[:, k], minlength=j - i) for k in range(each.shape[1])], axis=1)
            total /= total.sum(axis=1, keepdims=True)
            names.append(total.argmax(axis=1))
            scores.append(total.max(axis=1))
        names = pa.array(model.languages).take(pa.array(np.concatenate([np.zeros(0, int), *names])))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang", "score"])

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return giving_back(partial(map, of_batch))(batches)

    return F.when(text.rlike(r"\p{L}"), predict(F.lower(text))).otherwise(unknown)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure accuracy: a fifth, by a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def language_model(docs: DataFrame) -> ByteNetwork | None:
    return train_language_model(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    docs = read(spark, folder, "documents")
    guess = docs.select("doc_id", held_out().alias("held_out"), predict_language(language_model(docs), F.col("text")).alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))
