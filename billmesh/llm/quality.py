"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of its neighbours weigh on
its label, and so do the labels next to it. Labels are known for documents only,
so training starts from lines that inherit them, then lets the lines of bad
documents that look good be good. A document's quality is the mean probability
of good lines, weighted by their length, put through a logistic calibration.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billmesh.llm.labelled import fit_logistic, labelled_sample
from billmesh.storage import checkpoint_root

#: Labelled documents of each class that the model is fitted on at most.
SAMPLE_PER_CLASS = 2_500
#: The fit cuts documents into stretches of so many lines, so that a long one doesn't lengthen all others.
_TRAINING_LINES = 200
#: Chain positions held at once while scoring.
_CELLS = 400_000
_FEATURES = 9


def _character_classes() -> np.ndarray:
    """Rows: upper-case letters, all letters, digits, symbols; one column for each Latin-1 character."""
    table = np.zeros((4, 256), np.int64)
    for code in range(256):
        c = chr(code)
        table[:, code] = c.isupper(), c.isalpha(), c.isdigit(), not (c.isalnum() or c.isspace() or c in ".,;:'\"?()-")
    return table


_CLASSES = _character_classes()


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line, and the lines' lengths in characters."""
    lines = text.split("\n")
    codes = np.frombuffer(text.encode("latin-1", "replace") + b"\n", np.uint8)
    lengths = np.array([len(line) for line in lines])
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    upper, letters, digits, symbols = (np.add.reduceat(row[codes], starts) for row in _CLASSES)
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    seen = Counter(lines)
    some, word = np.maximum(lengths, 1), np.maximum(n_words, 1)
    repeated, shouted, marked = 1 - distinct / word, upper / np.maximum(letters, 1), symbols / some
    features = np.stack(
        [
            np.where(n_words > 0, repeated, 0.0),
            (n_words > 3) * (repeated > 0.5),
            shouted,
            shouted > 0.5,
            np.minimum(marked * 5, 1),
            marked > 0.04,
            digits / some,
            lengths == 0,
            np.array([seen[line] > 1 for line in lines]) * (lengths > 0),
        ],
        axis=1,
    ).astype(float)
    return features, lengths


def with_neighbours(features: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it, and a constant."""
    padded = np.pad(features, ((1, 1), (0, 0)))
    return np.hstack([features, padded[:-2], padded[2:], np.ones((len(features), 1))])


def chain_marginals(unary: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of two states.

    ``unary``: (chains, longest) log-odds of state 1, padded behind ``lengths``.
    Returns the probability of state 1 at each place and, summed over all
    places, the expected (2, 2) transitions.
    """
    n, longest = unary.shape
    states = np.stack([np.ones_like(unary), np.exp(np.clip(unary, -30, 30))], axis=2)
    move = np.exp(transition)
    forward = np.empty((longest, n, 2))
    for t in range(longest):
        message = states[:, t] if t == 0 else forward[t - 1] @ move * states[:, t]
        forward[t] = message / message.sum(1, keepdims=True)
    backward, marginal, moved = np.ones((n, 2)), np.zeros((n, longest)), np.zeros((2, 2))
    for t in range(longest - 1, -1, -1):
        inside = (t < lengths)[:, None]
        both = forward[t] * backward
        marginal[:, t] = np.where(inside[:, 0], both[:, 1] / both.sum(1), 0)
        if t:
            pair = forward[t - 1][:, :, None] * move * (states[:, t] * backward)[:, None, :]
            moved += (pair / pair.sum((1, 2), keepdims=True) * inside[:, :, None]).sum(0)
            following = (states[:, t] * backward) @ move.T
            backward = np.where(inside, following / following.sum(1, keepdims=True), 1.0)
    return marginal, moved


def _padded(rows: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(rows), max(map(len, rows))))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


@dataclass
class QualityModel:
    weights: np.ndarray  # of line features, for a good line
    transition: np.ndarray
    calibration: np.ndarray  # of the mean probability of good lines, and the intercept

    def good_shares(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean probability of good lines of each text."""
        shares, batch, cells = np.zeros(len(texts)), [], 0

        def flush() -> None:
            lengths = np.array([len(u) for _, u, _ in batch])
            marginal, _ = chain_marginals(_padded([u for _, u, _ in batch]), lengths, self.transition)
            for (i, _, weight), row, n in zip(batch, marginal, lengths):
                shares[i] = row[:n] @ weight / weight.sum()

        for i in np.argsort([t.count("\n") for t in texts], kind="stable").tolist():
            features, lengths = line_features(texts[i])
            unary = with_neighbours(features) @ self.weights
            if batch and (len(batch) + 1) * len(unary) > _CELLS:
                flush()
                batch = []
            batch.append((i, unary, lengths + 1.0))
        if batch:
            flush()
        return shares

    def score(self, texts: list[str]) -> np.ndarray:
        margin = self.good_shares(texts) * self.calibration[0] + self.calibration[1]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_chain(documents: list[np.ndarray], labels: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Line weights and transitions from documents' line features and labels."""
    lines = np.vstack([with_neighbours(d) for d in documents])
    lengths = np.array([len(d) for d in documents])
    owner = np.repeat(np.arange(len(documents)), lengths)
    good = labels[owner].astype(float)
    for _ in range(3):  # lines of bad documents that look good are good, but for each document's worst
        weights = fit_logistic(lines[:, :-1], good)
        margin = lines @ weights
        worst = np.full(len(documents), np.inf)
        np.minimum.at(worst, owner, margin)
        good = np.where(labels[owner] == 1, 1.0, (margin > 0) & (margin > worst[owner]))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    truth = np.zeros((len(documents), lengths.max()), int)
    truth[owner, place] = good
    inner = place > 0
    observed = np.zeros((2, 2))
    np.add.at(observed, (truth[owner[inner], place[inner] - 1], truth[owner[inner], place[inner]]), 1)
    transition, unary = np.zeros((2, 2)), np.zeros(truth.shape)
    speed = [np.zeros_like(weights), np.zeros_like(transition)]
    size = [np.zeros_like(weights), np.zeros_like(transition)]
    for step in range(1, steps + 1):  # Adam on the penalised likelihood
        unary[owner, place] = lines @ weights
        marginal, moved = chain_marginals(unary, lengths, transition)
        gradients = [
            (lines.T @ (good - marginal[owner, place]) - weights) / len(lines),
            (observed - moved - transition) / len(lines),
        ]
        for k, (value, gradient) in enumerate(zip((weights, transition), gradients)):
            speed[k] = 0.9 * speed[k] + 0.1 * gradient
            size[k] = 0.99 * size[k] + 0.01 * gradient**2
            value += 0.05 * speed[k] / (1 - 0.9**step) / (np.sqrt(size[k] / (1 - 0.99**step)) + 1e-8)
    return weights, transition


def _sampled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            features, _ = line_features(text.as_py() or "")
            rows.append(features.astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.binary())], names=["label", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit the field on a bounded sample of ``labels``: (doc_id, quality), where 1 is good.

    Without documents of both classes every text scores one half.
    """
    checkpoint_root(docs.sparkSession)
    sample = labelled_sample(docs, labels, "quality", per_class).checkpoint()
    rows = sample.mapInArrow(_sampled_features, "label int, features binary").collect()
    y = np.array([r.label for r in rows], int)
    if not 0 < y.sum() < len(y):
        return QualityModel(np.zeros(3 * _FEATURES + 1), np.zeros((2, 2)), np.zeros(2))
    documents = [np.frombuffer(r.features, np.float32).reshape(-1, _FEATURES).astype(float) for r in rows]
    stretches = [[d[i : i + _TRAINING_LINES] for i in range(0, len(d), _TRAINING_LINES)] for d in documents]
    model = QualityModel(*fit_chain([s for some in stretches for s in some], np.repeat(y, [len(some) for some in stretches])), np.zeros(2))
    shares = _apply(sample, "label", model.good_shares).collect()
    model.calibration = fit_logistic(
        np.array([[r.value] for r in shares]), np.array([r.label for r in shares], float), penalty=0.1
    )
    return model


def _apply(docs: DataFrame, key: str, function) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                values = function([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part[key], pa.array(values, pa.float64())], names=[key, "value"])

    return docs.select(F.col(key).cast("long").alias(key), "text").mapInArrow(run, f"{key} long, value double")


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every whole text: 0 bad to 1 good, one row per input row.

    A null or empty text is a single blank line and is scored as such.
    """
    return _apply(docs, "doc_id", model.score).withColumnRenamed("value", "score")
