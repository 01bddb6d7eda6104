"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its evidence is a linear score of the shape of the
line and of the lines beside it, and a transition score ties neighbouring
labels.  Forward-backward gives each line's probability of being good; weighted
by line length they add up to the share of good text, and a logistic curve of
that share is the document's quality.

Labels exist for documents only, so in training each line takes the label of its
document, and the curve is fitted to how much good text good documents have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.text import SLICE_BYTES, map_rows

# Most labelled documents that the model is fitted on.  The model has a few dozen
# weights, so more rows would not change it.
TRAINING_DOCUMENTS = 4000

# Most lines of a document that the model is fitted on, which bounds what one text adds.
TRAINING_LINES = 500

# Bytes by kind, for the shares that describe a line.
KINDS = {
    "upper": bytes(range(0x41, 0x5B)),
    "digit": bytes(range(0x30, 0x3A)),
    "space": b" \t",
    "stop": b".,;:",
    "shout": b"!?",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@\\^_`{}~[]()\"",
}


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, line lengths, and the number of lines of each text.

    Features: log length, root of the share of each byte kind (so rare marks count), mean word length, whether the
    line occurred before in its text, share of words that repeat the word before
    them; then the same of the line before and of the
    line after (zero beyond the text's ends), and a constant.
    """
    counts = np.array([text.count(b"\n") + 1 for text in texts])
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = (ends - starts).astype(float)
    columns = [np.log1p(length) / 5]
    for kind in KINDS.values():
        table = np.zeros(256, np.uint8)
        table[list(kind)] = 1
        columns.append(np.sqrt(np.add.reduceat(table[data], starts, dtype=np.int64) / np.maximum(length, 1)))
    columns.append(np.minimum(length / (1 + columns[3] ** 2 * length), 40) / 10)
    repeated, stammer = np.empty(len(starts)), np.empty(len(starts))
    at = 0
    for text in texts:
        seen: set[bytes] = set()
        for line in text.split(b"\n"):
            repeated[at] = line in seen
            seen.add(line)
            words = line.split()
            stammer[at] = sum(map(eq, words, islice(words, 1, None))) / max(len(words), 1)
            at += 1
    own = np.column_stack([*columns, repeated, stammer])
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + counts - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), length, counts


@dataclass
class LineField:
    """Weights of the line evidence, the log score of keeping the label, and the
    slope and middle of the curve from share of good text to quality."""

    weights: np.ndarray
    stay: float
    slope: float = 10.0
    middle: float = 0.5

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and that it has the label of the line before."""
        return forward_backward(features @ self.weights, self.stay, counts)

    def good_share(self, features: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities of being good, by document."""
        good, _ = self.marginals(features, counts)
        first = np.cumsum(counts) - counts
        return np.add.reduceat(good * (length + 1), first) / np.add.reduceat(length + 1, first)

    def quality(self, share: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (share - self.middle), -30, 30)))


def forward_backward(evidence: np.ndarray, stay: float, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of two-label chains; ``evidence`` is each line's log odds of good.

    All chains advance together, one line a step; longer chains come first so that
    those still running are a prefix.
    """
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    first, lengths = first[order], counts[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left") if len(lengths) else []
    keep = 1 / (1 + np.exp(-stay))
    move = np.array([[keep, 1 - keep], [1 - keep, keep]])
    odds = np.clip(evidence, -30, 30)
    local = np.column_stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))])
    ahead, back = local.copy(), np.ones_like(local)
    for step, n in enumerate(running):
        at = first[:n] + step
        if step:
            ahead[at] *= ahead[at - 1] @ move
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    same = np.ones(len(local))
    for step in range(len(running) - 1, 0, -1):
        at = first[:running[step]] + step
        coming = local[at] * back[at]
        pair = ahead[at - 1][:, :, None] * move * coming[:, None, :]
        same[at] = (pair[:, 0, 0] + pair[:, 1, 1]) / pair.sum(axis=(1, 2))
        back[at - 1] = coming @ move
        back[at - 1] /= back[at - 1].sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), same


def fit(features: np.ndarray, length: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 120, rate: float = 0.2,
        penalty: float = 1e-4) -> LineField:
    """Maximise the conditional likelihood of the documents' labels on all their lines.

    The gradient is the usual difference of observed and expected features, each
    document weighing the same; steps are scaled by running second moments (Adam).
    """
    truth = np.repeat(labels.astype(float), counts)
    weight = np.repeat(1 / counts, counts) / max(len(counts), 1)
    inner = np.ones(len(truth))
    inner[np.cumsum(counts) - counts] = 0
    values = np.zeros(features.shape[1] + 1)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        good, same = forward_backward(features @ values[:-1], values[-1], counts)
        keep = 1 / (1 + np.exp(-values[-1]))
        slope = np.append(features.T @ (weight * (truth - good)), (weight * inner * (1 - same)).sum())
        slope[-1] *= 1 - keep
        slope -= penalty * values
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        values += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    field = LineField(values[:-1], float(values[-1]))
    share = field.good_share(features, length, counts)
    field.slope, field.middle = curve(share, labels)
    return field


def curve(share: np.ndarray, labels: np.ndarray, penalty: float = 1e-4) -> tuple[float, float]:
    """Slope and middle of the logistic regression of the labels on the share of good text."""
    design = np.column_stack([share, np.ones_like(share)])
    values = np.array([10.0, -5.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ values, -30, 30)))
        slope = design.T @ (labels - p) / len(labels) - penalty * values
        bend = (design.T * (p * (1 - p))) @ design / len(labels) + penalty * np.eye(2)
        change = np.linalg.solve(bend, slope)
        values += change / max(1.0, np.abs(change).max() / 5)
    steep = max(values[0], 1e-3)
    return float(steep), float(-values[1] / steep)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field on at most ``most`` labelled documents, chosen by a hash of their id.
    Those of more than ``TRAINING_LINES`` lines are scored but not learned from.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad).  Rows with a null in
    either are left out; without any labelled text every document scores one half.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(1))
    rows = (docs.where(lines <= TRAINING_LINES).select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id")
            .select("label", F.coalesce("text", F.lit("")).cast("binary").alias("text")))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for label, text in zip(batch.column(0), batch.column(1)):
                features, length, _ = line_features([text.as_py()])
                yield label.as_py(), np.column_stack([features, length]).astype("<f4").tobytes()

    sample = map_rows(rows, measured, "label int, features binary").toPandas()
    width = line_features([b""])[0].shape[1]
    if sample.empty:
        return LineField(np.zeros(width), 0.0)
    sample = sample.sort_values(["label", "features"])
    lines = [np.frombuffer(f, "<f4").reshape(-1, width + 1) for f in sample["features"]]
    table = np.vstack(lines).astype(float)
    return fit(table[:, :-1], table[:, -1], np.array([len(x) for x in lines]), sample["label"].to_numpy())


def score(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text.

    A null text counts as empty, which is one empty line.
    """
    def flush(keys: list, held: list[bytes]) -> Iterator[tuple]:
        if keys:
            features, length, counts = line_features(held)
            yield from zip(keys, field.quality(field.good_share(features, length, counts)).tolist())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        keys, held, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                held.append(text.as_py() or b"")
                size += len(held[-1])
                if size >= SLICE_BYTES:
                    yield from flush(keys, held)
                    keys, held, size = [], [], 0
        yield from flush(keys, held)

    source = docs.selectExpr(f"`{id_col}` doc_id", f"cast(`{text_col}` as binary) text")
    return map_rows(source, rows, "doc_id long, score double")


def keep_good(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score one half or more, with all their columns."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [text or b"" for text in part.column(text_col).cast(pa.binary()).to_pylist()]
                features, length, counts = line_features(texts)
                yield part.filter(pa.array(field.quality(field.good_share(features, length, counts)) >= 0.5))

    return docs.mapInArrow(rows, docs.schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The third of the documents that takes no part in training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, by a field that never saw the held-out third."""
    field = train(docs, labels.where(~held_out()))
    return score(docs, field).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
