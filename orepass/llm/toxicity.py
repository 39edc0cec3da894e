"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The features of a text are its distinct words, pairs of neighbouring words and
pairs with one word between, each hashed to one of 2^`bits` slots. The model
is trained by FTRL-proximal: every weight has a learning rate of its own, and the
L1 term keeps weights without evidence at exactly zero, so that what tasks
receive is small and bounded by the number of slots.

Texts are scored whole. Training takes at most about `sample_rows` labelled rows,
drawn by a hash of their ids.

Defined results: a NULL or empty text is scored by the bias alone; rows without a
label are not learnt from; with no labelled rows at all the score is 0.5 for
every text (and predicted is 1). Other columns are never features.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z and makes other ASCII characters than letters spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def slots(text: str | None, bits: int) -> np.ndarray:
    """The slots of all words, pairs and skip-pairs of a text, with repeats."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    w = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
    a, b = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    first = w * a
    keys = np.concatenate([first, (first[:-1] ^ w[1:]) * b, (first[:-2] ^ (w[2:] << np.uint64(1))) * b])
    return ((keys ^ (keys >> np.uint64(29))) * a >> np.uint64(64 - bits)).astype(np.int32)


class Model:
    """Sparse weights of the slots and a bias."""

    def __init__(self, weights: np.ndarray, bias: float, bits: int):
        self.at, self.bits, self.bias = np.nonzero(weights)[0].astype(np.int32), bits, bias
        self.values, self._dense = weights[self.at].astype(np.float32), None

    def __getstate__(self):
        return self.__dict__ | {"_dense": None}

    def score(self, text: str | None) -> float:
        if self._dense is None:
            self._dense = np.zeros(1 << self.bits, np.float32)
            self._dense[self.at] = self.values
        s = slots(text, self.bits)
        s = np.unique(s[self._dense[s] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.bias + self._dense[s].sum(dtype=np.float64), -500, 500))))


def train(examples: list[np.ndarray], labels: np.ndarray, bits: int, alpha: float = 3.0, beta: float = 1.0,
          l1: float = 12.0, l2: float = 0.1, epochs: int = 5) -> Model:
    """FTRL-proximal over examples given as distinct slots, in the given order."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
    bias = 1 << bits  # the last slot, without L1

    def weights(at, zs, ns):
        w = -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(ns)) / alpha + l2)
        w[np.abs(zs) <= l1] = 0
        if at[-1] == bias:
            w[-1] = -zs[-1] / ((beta + np.sqrt(ns[-1])) / alpha)
        return w

    for _ in range(epochs):
        for x, y in zip(examples, labels):
            at = np.append(x, bias)
            zs, ns = z[at], n[at]
            w = weights(at, zs, ns)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            z[at] = zs + g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / alpha * w
            n[at] = ns + g * g
    w = weights(np.arange((1 << bits) + 1), z, n)
    return Model(w[:-1], float(w[-1]), bits)


def fit(examples: DataFrame, bits: int = 20, sample_rows: int = 16_000, **options) -> Model:
    """A model of `doc_id, text, toxic` rows (toxic: 0, 1 or NULL)."""
    rows = examples.select("doc_id", "text", "toxic").where("toxic is not null")
    share = min(1.0, sample_rows / max(1, rows.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))

    def features(batches):
        for b in batches:
            lists = [np.unique(slots(t.as_py(), bits)) for t in b.column(1)]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *lists]))),
                 b.column(2).cast(pa.int32())], ["order", "slots", "toxic"])

    table = (rows.where(drawn).select(F.xxhash64("doc_id", F.lit(1)).alias("order"), "text", F.col("toxic").cast("int"))
             .mapInArrow(features, "order long, slots array<int>, toxic int").toArrow().sort_by("order"))
    x = [s.values.to_numpy() for s in table["slots"]]
    return train(x, table["toxic"].to_numpy(), bits, **options)


def _scorer(docs: DataFrame, model: Model):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts):
        return texts.map(shared.value.score).astype("float64")

    return of(F.col("text"))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with columns `score` (0 to 1) and `predicted` (1 from a score of 0.5); others of these names are replaced."""
    scored = docs.withColumn("score", _scorer(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` with a score under 0.5; all of them if the model has learnt nothing."""
    if not len(model.at) and not model.bias:
        return docs
    return docs.where(_scorer(docs, model) < 0.5)
