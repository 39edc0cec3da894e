"""Packing tokenized documents into sequences of fixed length with bounded memory.

Each task takes its documents in order and keeps a fixed number of windows open.
The rest of a document that is not a full window goes where it leaves the
smallest gap; when it fits nowhere, the fullest window is filled up with its
first tokens and emitted. Windows still open at the end of the tasks are packed
again, those of many tasks together, so that a sequence with padding remains
only once per such group.

Defined results: a NULL text counts as empty; every document ends with the end
token, so an empty one is a piece of one token; repeated rows are packed each on
their own. Other columns are ignored.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orepass.session import new_work_dir

# Letters and marks whose tokens do not depend on anything around them.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_REMEMBERED = 1_000_000
# Tasks whose open windows are packed together at the end.
_TASKS_MERGED = 64


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: those that do not print are shown from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(shown)))}


class WordTokenizer:
    """Token ids of texts by a tokenizer that drops white space, with the ids of words remembered.

    Words never share tokens across a space, so a text's ids are those of its
    words in turn. Ids are little-endian 32-bit integers in a byte string.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.known = self.tokenizer.model, {"": b""}
        self.shown = byte_characters()

    def _part(self, part: str) -> bytes:
        if part not in self.known:
            text = part.encode().decode("latin-1").translate(self.shown)
            self.known[part] = np.array([t.id for t in self.model.tokenize(text)], "<u4").tobytes()
        return self.known[part]

    def _word(self, word: str) -> bytes:
        if m := _PLAIN.fullmatch(word):
            return self._part(m[1].lower()) + self._part(m[2])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        known = self.known
        new = set(words).difference(known)
        if len(known) + len(new) > _REMEMBERED:
            known.clear()
            known[""] = b""
            new = set(words)
        for w in new:
            known[w] = self._word(w)
        return b"".join(map(known.__getitem__, words))


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """The task process's tokenizer, kept for its next tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


class Packer:
    """Places pieces in open windows; `emitted` takes those of closed windows.

    A piece is (document, start, ids, tokens of the document); `place` gives it a
    sequence and an offset.
    """

    def __init__(self, length: int, windows: int, first_sequence: int):
        self.length, self.windows, self.next = length, windows, first_sequence
        self.open: dict[int, tuple[int, list]] = {}  # sequence -> (tokens, pieces)
        self.emitted: list[tuple] = []

    def place(self, doc, start: int, ids: bytes, total: int) -> None:
        n = len(ids) // 4
        while n:
            fits = [(self.length - used, s) for s, (used, _) in self.open.items() if used + n <= self.length]
            if fits:
                s = min(fits)[1]
            elif len(self.open) < self.windows or n >= self.length:
                s, self.next = self.next, self.next + 1
                self.open[s] = (0, [])
            else:
                s = max(self.open, key=lambda k: self.open[k][0])
            used, pieces = self.open[s]
            cut = min(n, self.length - used)
            pieces.append((doc, start, ids[:4 * cut], total, s, used))
            self.open[s] = (used + cut, pieces)
            if used + cut == self.length:
                self.emitted += self.open.pop(s)[1]
            start, ids, n = start + cut, ids[4 * cut:], n - cut

    def rest(self) -> list[tuple]:
        """The pieces of windows still open."""
        return [p for _, pieces in self.open.values() for p in pieces]


def _batch(pieces: list[tuple], open_: bool, kind: pa.DataType) -> pa.RecordBatch:
    doc, start, ids, total, sequence, offset = zip(*pieces) if pieces else [()] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, kind), *(pa.array(x, pa.int64()) for x in (start, [len(i) // 4 for i in ids])), pa.array(ids, pa.binary()),
         *(pa.array(x, pa.int64()) for x in (total, sequence, offset)), pa.array([open_] * len(pieces), pa.bool_())],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "open"])


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, windows: int = 32) -> DataFrame:
    """`doc_id, start, length, ids, doc_tokens, sequence_id, offset`: the pieces of all documents of `docs`.

    `ids` holds the piece's token ids as little-endian 32-bit integers. The
    pieces are written to a new folder under the session's checkpoint folder.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"

    def run(batches):
        packer, tokenize, arrow = Packer(length, windows, TaskContext.get().partitionId() << 32), _tokenizer(tokenizer_path), pa.int64()
        for b in batches:
            arrow = b.column(0).type
            for doc, text in zip(b.column(0), b.column(1)):
                ids = tokenize(text.as_py() or "") + end
                packer.place(doc.as_py(), 0, ids, len(ids) // 4)
                if len(packer.emitted) >= 2000:
                    yield _batch(packer.emitted, False, arrow)
                    packer.emitted = []
        yield _batch(packer.emitted, False, arrow)
        yield _batch(packer.rest(), True, arrow)

    def merge(table: pa.Table) -> pa.Table:
        group = table["merge"][0].as_py()
        packer = Packer(length, 1, ((1 << 30) + group) << 32)
        rows = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        for doc, start, ids, total in zip(*(rows[c].to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens"))):
            packer.place(doc, start, ids, total)
        return pa.Table.from_batches([_batch(packer.emitted + packer.rest(), False, rows["doc_id"].type)])

    folder = new_work_dir(docs.sparkSession, "packed")
    docs.select("doc_id", "text").mapInArrow(run, columns).write.option("compression", "zstd").parquet(folder)
    packed = docs.sparkSession.read.parquet(folder)
    task = F.shiftright("sequence_id", 32)
    merged = packed.where("open").groupBy(F.floor(task / _TASKS_MERGED).cast("long").alias("merge")).applyInArrow(
        lambda key, table: merge(table.append_column("merge", pa.array([key[0].as_py()] * len(table)))), columns)
    return packed.where("not open").unionByName(merged).drop("open")
