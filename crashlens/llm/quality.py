"""Text quality by a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, and some pairs of features have
one over pairs of bins.  The tables are learned by cyclic boosting: feature
after feature, a shallow tree over the bins is fitted to what is still wrong,
and its leaves are added to the feature's table.  A text's score is the sum of
the entries that its features fall into, through a logistic curve.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read
from crashlens.llm.words import shingle_hashes, slices, text_bytes, word_hashes

FEATURES = (
    "bytes", "words", "word_bytes", "letters", "capitals", "digits", "marks", "spaces", "lines", "stops",
    "other_words", "other_pairs", "top_mark", "line_bytes",
)
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS, RATE = 120, 60, 6, 0.1
#: Labelled texts that training reads at most, about.
TRAIN_TEXTS = 20_000

_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_SPACE = np.array([b in (9, 10, 11, 12, 13, 32) for b in range(256)])
_STOP = np.array([chr(b) in ".,;:?" for b in range(256)])
_MARK = ~(_LETTER | _DIGIT | _SPACE | _STOP)
_CLASSES = np.stack([_LETTER, _CAPITAL, _DIGIT, _MARK, _SPACE, np.arange(256) == 10, _STOP])


def text_features(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of FEATURES for each text: its length, and shares that describe its characters, words and repeats."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    text = np.repeat(np.arange(n), size)
    counts = np.bincount(text * 256 + raw, minlength=n * 256).reshape(n, 256).astype(np.float64)
    letters, capitals, digits, marks, spaces, lines, stops = (counts @ _CLASSES.T.astype(np.float64)).T
    words, of = word_hashes(raw, offsets)

    def different(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
        new = np.append(True, key[1:] != key[:-1])[: len(key)]
        return np.bincount(owner, minlength=n), np.bincount((key[new] >> np.uint64(44)).astype(np.int64), minlength=n)

    n_words, other_words = different(words, of)
    n_pairs, other_pairs = different(*shingle_hashes(words, of, width=2))
    b, w = np.maximum(size, 1), np.maximum(n_words, 1)
    columns = (
        np.log1p(size), np.log1p(n_words), (letters + digits) / w, letters / b, capitals / np.maximum(letters, 1), digits / b,
        marks / b, spaces / b, lines / w, stops / w, other_words / w, other_pairs / np.maximum(n_pairs, 1),
        (counts * _MARK).max(axis=1, initial=0) / w, size / (lines + 1),
    )
    return np.stack(columns, axis=1)


class AdditiveModel:
    """Lookup tables over bins: one per feature, and one for each of some pairs."""

    def __init__(self, cuts: np.ndarray):
        self.cuts = cuts  # (features, BINS - 1)
        self.start = 0.0
        self.single = np.zeros((len(cuts), BINS))
        self.pairs: list[tuple[int, int, np.ndarray]] = []

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, rows[:, i], side="left") for i, c in enumerate(self.cuts)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1, from 0 to 1."""
        bins = self.bins(rows)
        total = self.start + self.single[np.arange(len(self.cuts)), bins].sum(axis=1)
        coarse = bins * PAIR_BINS // BINS
        for a, b, table in self.pairs:
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def _split(slope: np.ndarray, bend: np.ndarray) -> tuple[float, int]:
    """The best cut of a row of bins into two: how much it gains, and the first bin of the upper part."""
    s, b = np.cumsum(slope)[:-1], np.cumsum(bend)[:-1]
    t, c = slope.sum() - s, bend.sum() - b
    gain = s * s / (b + 1) + t * t / (c + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (-1.0, 0)


def _leaves(slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
    """A tree of two levels over a row of bins: the value it adds to each bin."""
    out = np.zeros(len(slope))
    middle = _split(slope, bend)[1]
    for lo, hi in ((0, middle), (middle, len(slope))):
        at = lo + _split(slope[lo:hi], bend[lo:hi])[1]
        for x, y in ((lo, at), (at, hi)):
            out[x:y] = -RATE * slope[x:y].sum() / (bend[x:y].sum() + 1)
    return out


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables from rows of features and labels 0 or 1, both kinds weighing the same."""
    model = AdditiveModel(np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T)
    bins = model.bins(rows)
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    total = np.zeros(len(rows))

    def slopes(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, weight * (p - labels), minlength=size), np.bincount(cell, weight * p * (1 - p), minlength=size)

    for _ in range(ROUNDS):
        for f in range(rows.shape[1]):
            step = _leaves(*slopes(bins[:, f], BINS))
            model.single[f] += step
            total += step[bins[:, f]]
    coarse = bins * PAIR_BINS // BINS
    every = [(a, b) for a in range(rows.shape[1]) for b in range(a)]

    def gain(pair: tuple[int, int]) -> float:
        s, b = slopes(coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]], PAIR_BINS**2)
        return float((s * s / (b + 1)).sum())

    chosen = sorted(every, key=gain, reverse=True)[:PAIRS]
    model.pairs = [(a, b, np.zeros((PAIR_BINS, PAIR_BINS))) for a, b in chosen]
    for _ in range(PAIR_ROUNDS):
        for a, b, table in model.pairs:
            s, c = (x.reshape(PAIR_BINS, PAIR_BINS) for x in slopes(coarse[:, a] * PAIR_BINS + coarse[:, b], PAIR_BINS**2))
            cut = _split(s.sum(axis=1), c.sum(axis=1))[1]
            step = np.zeros_like(table)
            for rows_ in (slice(0, cut), slice(cut, PAIR_BINS)):  # a cut of one feature, then one of the other on either side
                at = _split(s[rows_].sum(axis=0), c[rows_].sum(axis=0))[1]
                for columns in (slice(0, at), slice(at, PAIR_BINS)):
                    step[rows_, columns] = -RATE * s[rows_, columns].sum() / (c[rows_, columns].sum() + 1)
            table += step
            total += step[coarse[:, a], coarse[:, b]]
    return model


def features_of(text: Column) -> Column:
    """The features of a text as an array."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        raw, offsets = text_bytes(texts)
        rows = [text_features(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]) for i, j in slices(offsets)]
        flat = pa.array(np.concatenate([np.zeros((0, len(FEATURES))), *rows]).reshape(-1))
        return pa.FixedSizeListArray.from_arrays(flat, len(FEATURES)).cast(pa.list_(pa.float64()))

    return features(text)


def train_quality_model(labelled: DataFrame) -> AdditiveModel | None:
    """Learn from rows (id, text, quality); about TRAIN_TEXTS of them are read, chosen by a hash of the id.

    Rows without a label are left out.  Without labels of both kinds there is no model.
    """
    rows = labelled.where("quality is not null")
    count = rows.count()
    dice = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    got = rows.where(dice < min(1.0, TRAIN_TEXTS / max(count, 1))).select("id", "quality", features_of(F.col("text")).alias("x")).collect()
    got.sort(key=lambda r: (r["id"], r["x"]))
    labels = np.array([r["quality"] for r in got])
    return fit(np.array([r["x"] for r in got]), labels) if len(set(labels)) > 1 else None


def quality_score(model: AdditiveModel | None, text: Column) -> Column:
    """Probability that a text is of good quality; a null text counts as an empty one.  Without a model all get 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        raw, offsets = text_bytes(texts)
        scores = [
            model.score(text_features(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])) for i, j in slices(offsets)
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(text)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure accuracy: a third, by a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document: doc_id, held_out, score, predicted."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", "quality").where("quality is not null").where(~held_out())
    # Only the sampled labels are joined, so that few texts move.
    count = labels.count()
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = labels.where(dice < min(1.0, TRAIN_TEXTS / max(count, 1)))
    labelled = docs.join(F.broadcast(picked), "doc_id").select(F.col("doc_id").alias("id"), "text", "quality")
    model = train_quality_model(labelled)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
