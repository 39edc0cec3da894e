"""Scoring texts with a context-tree-weighted model of bytes, next to a word-frequency base.

A text is its words, lower-cased in A-Z, with one space between them and an end
symbol. Each byte is a sequence of eight binary choices. For every choice there
is a tree of contexts: the 0, 1, ... `depth` bytes before. Each node estimates
the choice by Krichevsky-Trofimov from the counts of the training texts, and
context-tree weighting mixes the estimates of all depths by how well they would
have coded the training texts. The sum of the logarithms is the text's
probability; per byte it is the code length.

Counting is distributed: tasks count the byte sequences and words of their texts,
and Spark adds the counts up. The trees hold every context of the training texts,
whatever their number. Contexts with the same last two bytes form a subtree, which a
task weighs by itself; only the levels above, whose size is bounded by the number of
byte pairs, are put together in one place. Each distinct sequence of the texts is scored once.
Tasks get the scores of the most frequent sequences and words as a table; all others
are scored by a join, so that no score depends on what is frequent.

Defined results: a NULL text counts as empty and has the end symbol alone; with
no training text every choice has probability 1/2. Words are told apart by a
64-bit hash. Other columns of the input are ignored.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orepass.llm.graph import materialize

_END = b"\n"
_END_KEY = np.uint64(xxhash.xxh64_intdigest(_END, 0))
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_BLOCK = 1 << 20  # bytes of text worked on at once
_HELD_OUT = np.uint64(1 << 56)  # marks sequences of held-out texts; they have up to seven bytes
_SHARED = 2  # context bytes that the sequences of a subtree have in common
_SUBTREES = 512  # groups in which subtrees are worked on
_TASKS_MERGED = 64  # tasks whose counts are added up at once


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))


def _blocks(column):
    """Consecutive texts of an Arrow column as lists of words, about `_BLOCK` bytes at a time: (first row, lists)."""
    first, lists, size = 0, [], 0
    for i, t in enumerate(column):
        words = _words(t.as_py())
        lists.append(words)
        size += sum(map(len, words)) + len(words) + 1
        if size >= _BLOCK:
            yield first, lists
            first, lists, size = i + 1, [], 0
    if lists:
        yield first, lists


def _sequences(lists: list[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the `depth` bytes before it, as one integer, and where each text starts.

    What comes before a text is `depth` end symbols.
    """
    parts = [b" ".join(w) + _END for w in lists]
    a = np.frombuffer(_END * depth + (_END * depth).join(parts), np.uint8).astype(np.uint64)
    code = np.zeros(len(a) - depth, np.uint64)
    for i in range(depth + 1):
        code = (code << np.uint64(8)) | a[i:len(a) - depth + i]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    starts = np.concatenate([[0], np.cumsum(sizes[:-1] + depth)]).astype(np.int64)
    keep = np.ones(len(code), bool)
    if depth:
        keep[(starts[1:, None] - 1 - np.arange(depth)[None, :]).ravel()] = False
    return code[keep], np.concatenate([[0], np.cumsum(sizes[:-1])]).astype(np.int64)


class _Counter:
    """Counts of integers, kept as sorted distinct values with bounded memory for the new ones."""

    def __init__(self, limit: int = 1 << 21):
        self.keys, self.n, self.new, self.size, self.limit = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0, limit

    def add(self, keys: np.ndarray) -> None:
        self.new.append(keys)
        self.size += len(keys)
        if self.size >= self.limit:
            self.fold()

    def fold(self) -> None:
        if self.new:
            new, self.new, self.size = np.concatenate(self.new), [], 0
            k, n = np.unique(new, return_counts=True)
            at = np.searchsorted(self.keys, k)
            old = np.searchsorted(self.keys, k, side="right") > at
            self.n[at[old]] += n[old]
            self.keys, self.n = np.insert(self.keys, at[~old], k[~old]), np.insert(self.n, at[~old], n[~old])


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers, small or alike at the front, in few bytes: first all lowest bytes, then all next ones, compressed."""
    return pa.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _pack_counts(part: int, task: int, keys: np.ndarray, n: np.ndarray) -> dict:
    """A row of sorted distinct keys and their counts; keys are kept as the steps between them."""
    return {"part": part, "task": task, "size": len(keys), "keys": _pack(np.diff(keys, prepend=np.uint64(0))), "n": _pack(n)}


def _unpack_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(_unpack(row["keys"], row["size"]), dtype=np.uint64), _unpack(row["n"], row["size"]).astype(np.int64)


_COUNTS = pa.schema([("part", pa.int32()), ("task", pa.int32()), ("size", pa.int64()), ("keys", pa.binary()), ("n", pa.binary())])
_COUNTS_SQL = "part int, task int, size long, keys binary, n binary"


def _merge(table: pa.Table) -> pa.Table:
    """One row with the sums of several."""
    rows = table.to_pylist()
    keys, n = map(np.concatenate, zip(*map(_unpack_counts, rows)))
    keys, at = np.unique(keys, return_inverse=True)
    return pa.Table.from_pylist([_pack_counts(rows[0]["part"], rows[0]["task"], keys, np.bincount(at, weights=n).astype(np.int64))], _COUNTS)


def count(texts: DataFrame, depth: int) -> DataFrame:
    """Counts over `text, held_out` rows: a packed row for each group of subtrees, then for each group of words of training texts."""
    shared = np.uint64((1 << (8 * min(_SHARED, depth))) - 1)

    def run(batches):
        grams, words, task = _Counter(), _Counter(), TaskContext.get().partitionId() // _TASKS_MERGED
        for batch in batches:
            for first, lists in _blocks(batch.column(0)):
                held = batch.column(1).slice(first, len(lists)).to_numpy(zero_copy_only=False)
                code, starts = _sequences(lists, depth)
                grams.add(code | np.repeat(held * _HELD_OUT, np.diff(np.append(starts, len(code)))))
                learnt = [w for w, h in zip(lists, held) if not h]
                words.add(np.concatenate([*map(_word_keys, learnt), np.full(len(learnt), _END_KEY)]))
        for c, part_of in ((grams, lambda k: (((k >> np.uint64(8)) & shared) * np.uint64(40503) & np.uint64(0xFFFF)) >> np.uint64(7)),
                           (words, lambda k: np.uint64(_SUBTREES) + (k >> np.uint64(58)))):
            c.fold()
            part = part_of(c.keys).astype(np.int32)
            order = np.argsort(part, kind="stable")
            edges = np.nonzero(np.diff(part[order], prepend=-1, append=-1))[0] if len(order) else []
            for a, b in zip(edges[:-1], edges[1:]):
                own = order[a:b]
                yield pa.RecordBatch.from_pylist([_pack_counts(int(part[own[0]]), task, c.keys[own], c.n[own])], _COUNTS)

    # First the counts of neighbouring tasks are added up, so that no group grows with the number of tasks.
    found = texts.mapInArrow(run, _COUNTS_SQL).groupBy("part", "task").applyInArrow(_merge, _COUNTS_SQL)
    return found.groupBy("part").applyInArrow(_merge, _COUNTS_SQL)


def unpacked(counts: DataFrame) -> DataFrame:
    """`key, n` rows of packed counts, with `log` if they have it."""
    scored = "log" in counts.columns

    def run(batches):
        for b in batches:
            for row in b.to_pylist():
                columns = [x.view(np.int64) for x in _unpack_counts(row)] + ([np.frombuffer(row["log"], "<f4")] if scored else [])
                for i in range(0, row["size"], 1 << 16):
                    yield pa.RecordBatch.from_arrays([pa.array(c[i:i + (1 << 16)]) for c in columns], ["key", "n", "log"][:len(columns)])

    return counts.mapInArrow(run, "key long, n long" + ", log float" * scored)


def _least_count(rows: DataFrame, most: int) -> int:
    """The smallest power of two t such that at most `most` rows have n >= t."""
    sizes = {r["p"]: r["count"] for r in rows.groupBy(F.floor(F.log2("n")).cast("int").alias("p")).count().collect()}
    left, power = most, max(sizes, default=0) + 1
    for p in sorted(sizes, reverse=True):
        if sizes[p] > left:
            break
        left, power = left - sizes[p], p
    return 1 << power


class Lookup:
    """A hash table from integers to row numbers in NumPy arrays."""

    def __init__(self, keys: np.ndarray):
        size = 1 << max(4, math.ceil(math.log2(len(keys) * 2 + 1)))
        self.mask, self.shift = np.uint64(size - 1), np.uint64(64 - int(math.log2(size)))
        self.keys, self.rows = np.full(size, _EMPTY), np.zeros(size, np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(left):
            free = self.keys[at] == _EMPTY
            self.keys[at[free]], self.rows[at[free]] = keys[left[free]], left[free]
            lost = self.keys[at] != keys[left]
            left, at = left[lost], (at[lost] + np.uint64(1)) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        at = self._slot(keys)
        found = self.keys[at]
        out = np.where(found == keys, self.rows[at], np.int32(-1))
        left = np.nonzero((found != keys) & (found != _EMPTY))[0]
        at = at[left]
        while len(left):
            at = (at + np.uint64(1)) & self.mask
            found = self.keys[at]
            hit = found == keys[left]
            out[left[hit]] = self.rows[at[hit]]
            go = ~hit & (found != _EMPTY)
            left, at = left[go], at[go]
        return out


def _lgamma(x: np.ndarray) -> np.ndarray:
    """log Gamma of positive numbers: Stirling's series after a shift."""
    shift = np.zeros_like(x)
    for i in range(7):
        shift += np.log(x + i)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - shift


def _block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _lgamma(zeros + 0.5) + _lgamma(ones + 0.5) - _lgamma(zeros + ones + 1.0) - math.log(math.pi)


def _nodes(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary nodes of one depth from sorted sequences (context, byte): keys (context, choices so far), zeros, ones."""
    keys, zeros, ones = [], [], []
    context, byte = code >> np.uint64(8), code & np.uint64(255)
    for k in range(8):
        key = (context << np.uint64(8)) | np.uint64(1 << k) | (byte >> np.uint64(8 - k))
        first = np.nonzero(np.concatenate([[True], key[1:] != key[:-1]]))[0]
        one = ((byte >> np.uint64(7 - k)) & np.uint64(1)).astype(np.float64)
        keys.append(key[first])
        ones.append(np.add.reduceat(n * one, first))
        zeros.append(np.add.reduceat(n * (1 - one), first))
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    return keys[order], np.concatenate(zeros)[order], np.concatenate(ones)[order]


def _ending(key: np.ndarray, d: int) -> np.ndarray:
    """Sequences or nodes with only the last `d` bytes of their contexts."""
    return key & np.uint64((1 << (8 * d + 8)) - 1)


def _levels(code: np.ndarray, n: np.ndarray, depth: int, first: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sorted sequences and their counts for each number of context bytes from `depth` down to `first`."""
    levels = {}
    for d in range(depth, first - 1, -1):
        code, at = np.unique(_ending(code, d), return_inverse=True)
        n = np.bincount(at, weights=n, minlength=len(code))
        levels[d] = code, n
    return levels


class ContextTree:
    """The weighted context trees: for each node, the mixed log-odds of a one if it is the deepest one known.

    Trees can be worked out in parts. Subtrees begin at some depth; the tree `above` them ends there,
    and takes the weighted probabilities `below` its last nodes from them.
    """

    def __init__(self, grams: dict[int, tuple[np.ndarray, np.ndarray]], depth: int, above: ContextTree | None = None,
                 below: np.ndarray | None = None):
        """`grams[d]`: sorted sequences of d context bytes and one byte, with all their occurrences in training."""
        self.depth, first = depth, min(grams)
        tree = {d: _nodes(*g) if len(g[0]) else (np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)) for d, g in grams.items()}
        # From the leaves up: weigh a node's own estimate against the product over its children.
        share, parents = {}, {}
        for d in range(depth, first - 1, -1):
            keys, zeros, ones = tree[d]
            own = _block_probability(zeros, ones)
            if d == depth:
                self.weighted, share[d] = own if below is None else below, np.ones(len(keys))
                continue
            at = parents[d + 1] = np.searchsorted(keys, _ending(tree[d + 1][0], d))
            children = np.bincount(at, weights=self.weighted, minlength=len(keys))
            self.weighted = np.logaddexp(own, children) - math.log(2)
            share[d] = np.exp(own - self.weighted - math.log(2))
        # From the root down: what the shallower nodes say, and how much they leave to the deeper ones.
        self.keys, self.odds = (dict(above.keys), dict(above.odds)) if above else ({}, {})
        for d in range(first, depth + 1):
            keys, zeros, ones = tree[d]
            estimate = (ones + 0.5) / (zeros + ones + 1.0)
            if d > first:
                said, left = self.said + self.left * share[d - 1] * before, self.left * (1 - share[d - 1])
                self.said, self.left = said[parents[d]], left[parents[d]]
            elif above:
                at = np.searchsorted(above.keys[d], keys)
                self.said, self.left = above.said[at], above.left[at]
            else:
                self.said, self.left = np.zeros(len(keys)), np.ones(len(keys))
            before, self.keys[d] = estimate, keys
            one = np.clip(self.said + self.left * estimate, 1e-15, 1 - 1e-15)
            # Log-odds stay exact where a probability would round to 0 or 1.
            self.odds[d] = (np.log(one) - np.log1p(-one)).astype(np.float32)

    def log10(self, code: np.ndarray) -> np.ndarray:
        """log10 of the probability of each sequence's last byte after its context."""
        out, byte = np.zeros(len(code)), code & np.uint64(255)
        for k in range(8):
            odds, left = np.zeros(len(code)), np.arange(len(code))
            for d in range(self.depth, -1, -1):
                if not len(left) or not len(self.keys[d]):
                    continue
                context = (code[left] >> np.uint64(8)) & np.uint64((1 << (8 * d)) - 1)
                key = (context << np.uint64(8)) | np.uint64(1 << k) | (byte[left] >> np.uint64(8 - k))
                at = np.minimum(np.searchsorted(self.keys[d], key), len(self.keys[d]) - 1)
                hit = self.keys[d][at] == key
                odds[left[hit]] = self.odds[d][at[hit]]
                left = left[~hit]
            out -= np.log1p(np.exp(np.where((byte >> np.uint64(7 - k)) & np.uint64(1), -odds, odds))) / math.log(10)
        return out


def score_sequences(counts: DataFrame, depth: int) -> DataFrame:
    """Packed counts of all distinct byte sequences with `log`: log10 of the last byte's probability, as 32-bit floats."""
    top = min(_SHARED, depth)

    def read(row):
        key, n = _unpack_counts(row)
        learnt = key < _HELD_OUT
        return key & ~_HELD_OUT, n, _levels(key[learnt], n[learnt], depth, top)

    def weigh(batches):
        for b in batches:
            for row in b.to_pylist():
                tree = ContextTree(read(row)[2], depth)
                yield pa.RecordBatch.from_arrays([pa.array(tree.keys[top].view(np.int64)), pa.array(tree.weighted)], ["key", "weighted"])

    def score(batches):
        for b in batches:
            for row in b.to_pylist():
                key, n, grams = read(row)
                code, at = np.unique(key, return_inverse=True)
                log = ContextTree(grams, depth, above=shared.value).log10(code).astype("<f4").tobytes()
                yield pa.RecordBatch.from_pylist([_pack_counts(row["part"], 0, code, np.bincount(at, weights=n).astype(np.int64)) | {"log": log}],
                                                 _COUNTS.append(pa.field("log", pa.binary())))

    below = counts.mapInArrow(weigh, "key long, weighted double").toArrow().sort_by("key")
    short = (unpacked(counts).where(F.col("key") < int(_HELD_OUT)).groupBy(F.col("key").bitwiseAND(F.lit((1 << (8 * top + 8)) - 1)).alias("key"))
             .agg(F.sum("n").alias("n")).toArrow())
    grams = _levels(short["key"].to_numpy().view(np.uint64), short["n"].to_numpy(), top, 0)
    shared = counts.sparkSession.sparkContext.broadcast(ContextTree(grams, top, below=below["weighted"].to_numpy()))
    return counts.mapInArrow(score, _COUNTS_SQL + ", log binary")


def _lists(keys: np.ndarray, chosen: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """The chosen keys of each text."""
    ends = np.cumsum(np.add.reduceat(chosen.astype(np.int64), starts))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(keys[chosen].view(np.int64)))


class Scorer:
    """Scores texts in tasks: frequent byte sequences and frequent words by hash table."""

    def __init__(self, depth: int, codes: pa.Table, words: pa.Table):
        """`codes` and `words` have `key, log` rows."""
        self.depth, self.ready = depth, False
        self.tables = [(t["key"].to_numpy().view(np.uint64), np.append(t["log"].to_numpy(), 0.0)) for t in (codes, words)]

    def __call__(self, lists: list[list[bytes]]) -> dict:
        """Per text: score, tokens, frequent tokens, their base logs, and the keys of all other sequences and tokens."""
        if not self.ready:
            self.tables, self.ready = [(Lookup(keys), logs) for keys, logs in self.tables], True
        (codes, code_logs), (words, word_logs) = self.tables
        code, starts = _sequences(lists, self.depth)
        row = codes(code)  # -1, for what is not frequent, is the last row: 0
        sizes = np.fromiter(map(len, lists), np.int64, len(lists)) + 1
        keys = np.concatenate([x for w in lists for x in (_word_keys(w), np.array([_END_KEY]))])
        word = words(keys)
        first = np.concatenate([[0], np.cumsum(sizes[:-1])]).astype(np.int64)
        return {"score": np.add.reduceat(code_logs[row], starts), "tokens": sizes, "frequent": np.add.reduceat((word >= 0).astype(np.int64), first),
                "base": np.add.reduceat(word_logs[word], first), "rare_codes": _lists(code, row < 0, starts), "rare": _lists(keys, word < 0, first)}


def score_texts(docs: DataFrame, held_out: Column, depth: int = 6, frequent_sequences: int = 1 << 21,
                frequent_words: int = 1 << 20) -> DataFrame:
    """`doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte` per row of `docs`.

    The model and the base learn from the rows where `held_out` is false.
    """
    if not 0 <= depth <= 6:
        raise ValueError("depth must be 0 to 6 bytes")
    d = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = materialize(count(d.select("text", "held_out"), depth))
    words = unpacked(counts.where(F.col("part") >= _SUBTREES))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    divisor = math.log10(total["n"] + total["v"] + 1)
    words = words.select("key", "n", (F.log10(F.col("n") + 1) - F.lit(divisor)).alias("log"))
    sequences = unpacked(materialize(score_sequences(counts.where(F.col("part") < _SUBTREES), depth)))
    least = _least_count(sequences, frequent_sequences), _least_count(words, frequent_words)
    frequent = [t.where(F.col("n") >= n).select("key", "log").toArrow() for t, n in zip((sequences, words), least)]
    sequences, words = (t.where(F.col("n") < n) for t, n in zip((sequences, words), least))  # looked up by joins
    shared = d.sparkSession.sparkContext.broadcast(Scorer(depth, *frequent))

    def run(batches):
        for b in batches:
            for first, lists in _blocks(b.column(1)):
                r = shared.value(lists)
                own = b.slice(first, len(lists))
                size = np.fromiter((sum(map(len, w)) + max(len(w), 1) for w in lists), np.int64, len(lists))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(2), pa.array(r["tokens"]), pa.array(r["frequent"]), pa.array(r["base"]),
                     pa.array(r["score"]), pa.array(size), r["rare_codes"], r["rare"]],
                    ["doc_id", "held_out", "n_tokens", "frequent", "base", "frequent_score", "bytes", "rare_codes", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(d.mapInArrow(run, f"doc_id {kind}, held_out boolean, n_tokens long, frequent long, base double, "
                                           "frequent_score double, bytes long, rare_codes array<long>, rare array<long>")
                         .withColumn("row", F.monotonically_increasing_id()))

    def looked_up(keys: str, table: DataFrame) -> DataFrame:
        return scored.select("row", F.explode(keys).alias("key")).join(table.select("key", "log"), "key").groupBy("row")

    rare = looked_up("rare", words).agg(F.count("*").alias("rare_known"), F.sum("log").alias("rare_log"))
    codes = looked_up("rare_codes", sequences).agg(F.sum("log").alias("rare_score"))
    none = F.lit(0)
    score = F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.join(rare, "row", "left").join(codes, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("frequent") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(int(total["n"])).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_log", F.lit(0.0))
         - (F.size("rare") - F.coalesce("rare_known", none)) * F.lit(divisor)).alias("base_score"),
        score.alias("score"), (-score / F.lit(math.log10(2)) / F.col("bytes")).alias("bits_per_byte"))
