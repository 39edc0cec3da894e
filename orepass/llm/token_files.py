"""Token ids in files of directly addressable codes: any token can be read without decoding those around it.

An id is split into chunks of eight bits. The first level holds the lowest chunk of
every id, and a bitmap says which ids continue; the next level holds the second chunk of
those alone, and so on. Where a token's next chunk stands is the number of continuing
ids before it, which a directory gives for every 4096th id and the bitmap from there on.

A file is its levels (chunks, bitmap, directory), where each document starts, the ids of the
documents, and last a description of these parts:

    chunks 0 | more 0 | ranks 0 | chunks 1 | ... | starts | documents | JSON | its length (8 bytes) | DACTOKEN

Documents are written in ascending order of their ids over all files, whose order is kept in
column `first`, the number of tokens before a file.

Defined results: a NULL text counts as empty; every document ends with the end token; NULL
ids come first; repeated ids are each a document of their own, in the order of their texts; an
empty table gives no files. Other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orepass.llm.files import create, locate, open_file
from orepass.llm.graph import materialize
from orepass.llm.packing import byte_characters

_MAGIC = b"DACTOKEN"
_RANK = 4096  # ids between two entries of a directory
_RANGE_TOKENS = 1 << 20  # tokens of consecutive documents that are read at once

# White space and what follows up to the next white space. No token reaches from
# other characters into white space, so each such part has tokens of its own.
_PART = re.compile(r"\s*\S+|\s+$")
# Control characters that are white space here, but not to the tokenizer.
_ODD = re.compile("[\x1c-\x1f]")
# Parts whose line end, letters and marks (other than the apostrophe) have tokens of their own.
_PLAIN = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_REMEMBERED = 1_000_000


class PartTokenizer(dict):
    """Token ids of whole texts by a byte-level tokenizer; as a mapping, those of the parts seen so far.

    Ids are little-endian 32-bit integers in a byte string.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.characters = self.tokenizer.model, byte_characters()
        shape = json.loads(self.tokenizer.to_str())
        step = shape["pre_tokenizer"] or {}
        # What the parts rest on; texts are encoded whole by any other tokenizer.
        self.by_parts = (shape["normalizer"] is None and step.get("type") == "ByteLevel" and step["use_regex"]
                         and not step["add_prefix_space"] and shape["post_processor"] is None
                         and all(re.fullmatch(r"\S+", t["content"]) and not (t["lstrip"] or t["rstrip"] or t["single_word"])
                                 for t in shape["added_tokens"]))

    def _piece(self, piece: str) -> bytes:
        """The ids of letters, with or without a space before them, past the tokenizer's slower way for whole texts."""
        shown = piece.replace(" ", "Ġ") if piece.isascii() else piece.encode().decode("latin-1").translate(self.characters)
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        if m := _PLAIN.fullmatch(part):
            before, letters, marks = m.groups()
            found = self._piece(letters)
            if before:
                found = self[before] + found
            if marks:
                found += self[marks]
        else:
            found = self._whole(part)
        self[part] = found
        return found

    def __call__(self, text: str) -> bytes:
        if not self.by_parts or _ODD.search(text):
            return self._whole(text)
        if len(self) > _REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, _PART.findall(text)))


_tokenizers: dict[str, PartTokenizer] = {}


def _tokenizer(path: str) -> PartTokenizer:
    """The task process's tokenizer, kept for its next tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = PartTokenizer(path)
    return _tokenizers[path]


def write_file(path: str, docs: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
    """Write the ids of consecutive documents; `sizes` are their numbers of tokens."""
    parts, at = [], 0
    with create(path) as out:
        def put(data) -> None:
            nonlocal at
            out.write(data)
            parts.append((at, len(data)))
            at += len(data)

        rest, levels = ids.astype(np.uint32, copy=False), 0
        while levels == 0 or len(rest):
            put((rest & np.uint32(255)).astype(np.uint8).tobytes())
            rest = rest >> np.uint32(8)
            more = rest > 0
            put(np.packbits(more, bitorder="little").tobytes())
            put(np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), _RANK), dtype=np.int64))
                                if len(more) else []]).astype("<u8").tobytes())
            rest, levels = rest[more], levels + 1
        put(np.concatenate([[0], np.cumsum(sizes)]).astype("<u8").tobytes())
        sink = pa.BufferOutputStream()
        table = pa.table({"doc": docs})
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        put(sink.getvalue().to_pybytes())
        tail = json.dumps({"tokens": len(ids), "levels": levels, "parts": parts}).encode()
        out.write(tail + len(tail).to_bytes(8, "little") + _MAGIC)


class TokenFile:
    """A file of token ids opened for reading by ranges of tokens."""

    def __init__(self, path: str):
        self.file = open_file(path)
        size = self.file.size()
        tail = self._read(max(0, size - 16), min(16, size))
        if tail[8:] != _MAGIC:
            raise ValueError(f"{path} is not a file of token ids, or was not written to its end")
        length = int.from_bytes(tail[:8], "little")
        shape = json.loads(self._read(size - 16 - length, length))
        self.tokens, self.levels, self.parts = shape["tokens"], shape["levels"], shape["parts"]

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def _read(self, at: int, length: int) -> bytes:
        self.file.seek(at)
        return self.file.read(length)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """The documents' ids, and where each starts; the last start is the end."""
        starts, docs = (self._read(*p) for p in self.parts[-2:])
        return pa.ipc.open_stream(docs).read_all()["doc"].combine_chunks(), np.frombuffer(starts, "<u8").astype(np.int64)

    def _bits(self, level: int, start: int, stop: int) -> np.ndarray:
        at = self.parts[3 * level + 1][0]
        data = np.frombuffer(self._read(at + start // 8, (stop + 7) // 8 - start // 8), np.uint8)
        return np.unpackbits(data, bitorder="little")[start % 8:start % 8 + stop - start]

    def _rank(self, level: int, i: int) -> int:
        """How many ids before the i-th of a level continue in the next."""
        block = i // _RANK
        before = int.from_bytes(self._read(self.parts[3 * level + 2][0] + 8 * block, 8), "little")
        return before + int(self._bits(level, block * _RANK, i).sum())

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids of tokens `start` to `stop`, from the bytes that hold them alone."""
        out = np.zeros(stop - start, np.uint32)
        at = np.arange(stop - start)
        for level in range(self.levels):
            if not len(at):
                break
            out[at] |= np.frombuffer(self._read(self.parts[3 * level][0] + start, stop - start), np.uint8).astype(np.uint32) << np.uint32(8 * level)
            more = self._bits(level, start, stop).astype(bool)
            at = at[more]
            if len(at):
                start = self._rank(level, start)
                stop = start + len(at)
        return out


def write(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, file_tokens: int = 1 << 24) -> DataFrame:
    """Tokenize `docs` (`doc_id, text`) into files under `folder`; returns `path, first, tokens, documents` of each.

    A repeated task writes under a new name, and only the files of tasks that succeeded are returned.
    """
    locate(folder)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        tokenize, task = _tokenizer(tokenizer_path), TaskContext.get().partitionId()
        ids, kept, size, files = [], [], 0, []

        def close() -> None:
            nonlocal ids, kept, size
            path = f"{folder}/{task:06d}-{len(files):04d}-{uuid.uuid4().hex}.dac"
            write_file(path, pa.concat_arrays(kept), np.array([len(i) // 4 for i in ids]), np.frombuffer(b"".join(ids), "<u4"))
            files.append((path, task, len(files), size, len(ids)))
            ids, kept, size = [], [], 0

        for b in batches:
            first = 0
            for i, text in enumerate(b.column(1)):
                ids.append(tokenize(text.as_py() or "") + end)
                size += len(ids[-1]) // 4
                if size >= file_tokens:
                    kept.append(b.column(0).slice(first, i + 1 - first))
                    first = i + 1
                    close()
            if first < b.num_rows:
                kept.append(b.column(0).slice(first))
        if ids:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*files) if files else [()] * 5, (
            pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()))], ["path", "task", "file", "tokens", "documents"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = materialize(ordered.mapInArrow(run, "path string, task long, file long, tokens long, documents long"))
    before = F.sum("tokens").over(W.orderBy("task", "file").rowsBetween(W.unboundedPreceding, -1))  # one row per file
    return files.select("path", F.coalesce(before, F.lit(0)).alias("first"), "tokens", "documents")


def read(files: DataFrame, doc_id_type: str = "long") -> DataFrame:
    """`doc_id, start, ids` of every document in `files` (`path, first`): the tokens before it, and its own as 32-bit integers."""

    def ranges(batches):
        for b in batches:
            for path, first in zip(*(c.to_pylist() for c in b.columns)):
                with TokenFile(path) as f:
                    starts = f.documents()[1]
                cut = np.nonzero(np.diff(starts[:-1] // _RANGE_TOKENS, prepend=-1))[0]
                n = len(cut)
                yield pa.RecordBatch.from_arrays([pa.array([path] * n, pa.string()), pa.array([first] * n, pa.int64()), pa.array(cut, pa.int64()),
                                                  pa.array(np.append(cut[1:], len(starts) - 1), pa.int64())], ["path", "first", "a", "b"])

    def fetch(batches):
        for batch in batches:
            for path, first, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                with TokenFile(path) as f:
                    docs, starts = f.documents()
                    own = starts[a:b + 1]
                    data = f.ids(int(own[0]), int(own[-1])).astype("<u4").tobytes()
                at = (own - own[0]) * 4
                yield pa.RecordBatch.from_arrays([docs.slice(a, b - a), pa.array(own[:-1] + first), pa.array(
                    [data[i:j] for i, j in zip(at[:-1], at[1:])], pa.binary())], ["doc_id", "start", "ids"])

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = files.select("path", "first").mapInArrow(ranges, "path string, first long, a long, b long")
    return parts.repartition(tasks, "path", "a").mapInArrow(fetch, f"doc_id {doc_id_type}, start long, ids binary")
