"""Factorization machines over hashed features, trained on a bounded sample.

A document is a set of feature numbers with values. Its score is

    sigmoid(b + sum_i w_i x_i + 1/2 sum_f [(sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2])

where the last term equals the weighted sum over all feature pairs but costs
time linear in the number of features. Each ``x_i`` is scaled by how strongly
feature ``i`` alone tells the labels apart (its log odds). Features that do not,
but that together with another one say more than both alone, get a fixed scale;
the rest is left out, which keeps rare words from being learnt by heart.
``learn`` fits the weights on at most ``MAX_LABELLED`` documents per label value
in one Spark task and brings only the finished model to the driver; ``score``
then runs over every document in Arrow tasks, which hold the features of about a
megabyte of text at a time, however large their batches are.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.text_arrays import raw_bytes, slices

#: Labelled documents of each label value that training reads at most.
MAX_LABELLED = 6_000
FEATURE_BITS = 18
RANK = 4
#: Standard errors by which a feature's log odds must differ from zero to count.
LEAST_EVIDENCE = 2.5
#: The most frequent features, so many, are tested for effects that they have only in pairs.
PAIRED_FEATURES = 2_048
#: Standard deviations by which the labels of a pair's documents must differ from what both features alone foretell.
LEAST_PAIR_EVIDENCE = 6.0
#: Scale of features that count only in pairs.
PAIR_SCALE = 4.0

#: Turns a batch of documents, with their ``text``, into (feature numbers, values, bounds per document).
Features = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class Model:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    scales: np.ndarray

    def predict(self, index: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document; documents without features get the bias alone."""
        margin, _ = self._margin(*scaled(index, value, bounds, self.scales))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def _margin(self, index: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        linear = _sums(self.weights[index] * value, bounds)
        each = self.factors[index] * value[:, None]
        total = _sums(each, bounds)
        pairs = 0.5 * (total**2 - _sums(each**2, bounds)).sum(axis=1)
        return self.bias + linear + pairs, total


def _sums(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row range; empty ranges sum to zero."""
    out = np.zeros((len(bounds) - 1, *x.shape[1:]))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(x, bounds[:-1][full], axis=0)
    return out


def text_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about a megabyte of ``text``, in order; a longer text is a part of its own."""
    _, offsets = raw_bytes(batch.column("text"))
    for first, last in slices(offsets):
        yield batch.slice(first, last - first)


def scaled(index: np.ndarray, value: np.ndarray, bounds: np.ndarray, scales: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features that have a scale, with their values multiplied by it."""
    by = scales[index]
    kept = by != 0
    before = np.concatenate([[0], np.cumsum(kept)])
    return index[kept], (value * by)[kept], before[bounds]


def log_odds(index: np.ndarray, bounds: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per feature, the log ratio of its share among label 1 to that among label 0,
    and whether the documents give enough evidence for a difference."""
    marks = np.repeat(label == 1, np.diff(bounds))
    ones = np.bincount(index[marks], minlength=1 << FEATURE_BITS) + 0.5
    zeros = np.bincount(index[~marks], minlength=1 << FEATURE_BITS) + 0.5
    ratio = np.log(ones / ((label == 1).sum() + 1)) - np.log(zeros / ((label == 0).sum() + 1))
    return ratio, np.abs(ratio) >= LEAST_EVIDENCE * np.sqrt(1 / ones + 1 / zeros)


def paired_features(index: np.ndarray, bounds: np.ndarray, label: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Frequent features that, with another one, tell the labels apart better than both alone.

    The documents that hold both features of a pair are counted by label, for
    all pairs at once and a thousand documents at a time.
    """
    frequent = np.argsort(-np.bincount(index, minlength=1 << FEATURE_BITS), kind="stable")[:PAIRED_FEATURES]
    place = np.full(1 << FEATURE_BITS, -1)
    place[frequent] = np.arange(len(frequent))
    both = np.zeros((2, len(frequent), len(frequent)), np.float32)
    for mark in (0, 1):
        rows = np.flatnonzero(label == mark)
        for at in range(0, len(rows), 1000):
            some = rows[at : at + 1000]
            held = np.zeros((len(some), len(frequent)), np.float32)
            for n, row in enumerate(some):
                found = place[index[bounds[row] : bounds[row + 1]]]
                held[n, found[found >= 0]] = 1
            both[mark] += held.T @ held
    total = both.sum(axis=0)
    base = np.log(((label == 1).sum() + 0.5) / ((label == 0).sum() + 0.5))
    chance = 1 / (1 + np.exp(-np.clip(base + ratio[frequent][:, None] + ratio[frequent], -20, 20)))
    surprise = np.abs(both[1] - total * chance) - LEAST_PAIR_EVIDENCE * np.sqrt(total * chance * (1 - chance) + 1)
    np.fill_diagonal(surprise, -1)
    return frequent[(surprise > 0).any(axis=1)]


def train(index: np.ndarray, value: np.ndarray, bounds: np.ndarray, label: np.ndarray,
          steps: int = 800, batch: int = 64, rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> Model:
    """Fit by mini-batch gradient steps with per-weight step sizes.

    All documents are seen at least 8 times, small samples more often, until
    about ``steps`` steps are done (60 times at most).
    """
    rng = np.random.default_rng(seed)
    size = 1 << FEATURE_BITS
    ratio, evident = log_odds(index, bounds, label)
    scales = np.zeros(size)
    scales[paired_features(index, bounds, label, ratio)] = PAIR_SCALE
    scales[evident] = 4 * ratio[evident]
    index, value, bounds = scaled(index, value, bounds, scales)
    epochs = max(8, min(60, steps * batch // max(len(label), 1)))
    model = Model(0.0, np.zeros(size), rng.normal(0, 0.01, (size, RANK)), scales)
    seen_w, seen_v = np.full(size, 1e-4), np.full((size, RANK), 1e-4)
    seen_b, sizes = 1e-4, np.diff(bounds)
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            ends = np.concatenate([[0], np.cumsum(sizes[rows])])
            take = np.repeat(bounds[rows] - ends[:-1], sizes[rows]) + np.arange(ends[-1])
            i, x = index[take], value[take]
            margin, total = model._margin(i, x, ends)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[rows]) / len(rows)
            each = np.repeat(error, sizes[rows]) * x
            slope_v = each[:, None] * (np.repeat(total, sizes[rows], axis=0) - model.factors[i] * x[:, None])
            used, where = np.unique(i, return_inverse=True)
            g = np.bincount(where, each, len(used)) + decay * model.weights[used]
            seen_w[used] += g * g
            model.weights[used] -= rate * g / np.sqrt(seen_w[used])
            for f in range(RANK):
                g = np.bincount(where, slope_v[:, f], len(used)) + decay * model.factors[used, f]
                seen_v[used, f] += g * g
                model.factors[used, f] -= 0.3 * rate * g / np.sqrt(seen_v[used, f])
            seen_b += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
    return Model(float(model.bias), *[x.astype(np.float32) for x in (model.weights, model.factors, scales)])


def learn(docs: DataFrame, labels: DataFrame, label: str, features: Features, inputs: list[str],
          max_labelled: int = MAX_LABELLED) -> Model:
    """Fit a model on documents that ``labels`` marks 0 or 1 in column ``label``.

    For each label value the ``max_labelled`` documents with the lowest id hash
    are taken, so the sample is bounded and the same on every run. Rows with a
    null id or label are ignored; an id labelled several times counts as 1 if
    any of its labels is 1. Without labelled rows every score is one half.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    marked = marked.groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
    marks = sorted(r["_label"] for r in marked.select("_label").distinct().collect())
    if not marks:
        size = 1 << FEATURE_BITS
        return Model(0.0, np.zeros(size, np.float32), np.zeros((size, RANK), np.float32), np.zeros(size, np.float32))
    chosen = None
    for mark in marks:
        part = marked.where(F.col("_label") == mark).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
        chosen = part if chosen is None else chosen.unionByName(part)
    chosen = chosen.withColumnRenamed("doc_id", "_labelled")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_parts(whole)):
            index, value, bounds = features(batch)
            rows = [
                (index[a:b].astype(np.int32).tobytes(), value[a:b].astype(np.float32).tobytes())
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            yield pa.record_batch(
                [batch.column("_label"), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
                ["_label", "_index", "_value"],
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("_label", pa.int32()), ("_index", pa.binary()), ("_value", pa.binary())]))
        rows = rows.sort_by([(c, "ascending") for c in rows.column_names])
        index, value = (np.frombuffer(b"".join(x.as_py() for x in rows.column(c)), t) for c, t in ((1, np.int32), (2, np.float32)))
        bounds = np.concatenate([[0], np.cumsum([len(x.as_buffer()) // 4 for x in rows.column(1)], dtype=np.int64)]).astype(np.int64)
        yield pa.record_batch([pa.array([pickle.dumps(train(index, value, bounds, rows.column(0).to_numpy().astype(float)))], pa.binary())], ["model"])

    texts = docs.select("doc_id", *inputs).join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
    packed = texts.select("_label", *inputs).mapInArrow(pack, "_label int, _index binary, _value binary")
    return pickle.loads(packed.repartition(1).mapInArrow(fit, "model binary").first()["model"])


def score(docs: DataFrame, model: Model, features: Features, inputs: list[str], out: str = "score") -> DataFrame:
    """Add ``out``, the model's probability of label 1, to every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = text_parts(pa.RecordBatch.from_struct_array(column))
            yield pa.array(np.concatenate([np.zeros(0), *[shared.value.predict(*features(part)) for part in parts]]))

    return docs.withColumn(out, probability(F.struct(*[F.col(c) for c in inputs])))


def held_out(doc_id: str = "doc_id"):
    """True for about a fifth of the ids: those whose labels training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def distinct_features(number: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct feature numbers, with values of equal length in sum of squares one."""
    pairs = np.unique((text.astype(np.int64) << FEATURE_BITS) | number.astype(np.int64))
    owner = pairs >> FEATURE_BITS
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    sizes = np.diff(bounds)
    value = np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)
    return pairs & ((1 << FEATURE_BITS) - 1), value, bounds
