"""Token-id files: equal-length sequences that a trainer reads at random without copying.

Documents are encoded in ascending id order and their ids packed, one document
after the other, into sequences of a fixed length.  Each task writes one Arrow
file whose batches hold two fixed-size-list columns, ``ids`` and ``mask`` (true
for a real id, false for the filling at the end of the file's last sequence).
The data is not compressed, so a memory-mapped batch serves any sequence in
place.  Beside the files lies a Parquet table with the place of every document.
"""

from __future__ import annotations

import json
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.batches import keep_long_lived
from starloom.llm.storage import open_folder

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
# Pieces of text that one Python worker remembers before it starts afresh.
CACHE_PIECES = 800_000


class WordTokenizer:
    """A lower-casing tokenizer that drops white space, encoding each distinct piece of a text once.

    Texts are cut where the tokenizer would cut them, after the same
    normalisation, and only pieces not seen before go to the tokenizer.  Texts
    in which that could differ (a final sigma, a special token written out) go
    to it whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(self.tokenizer.to_str())
        if [n["type"] for n in spec["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} does not lower-case its text and drop white space")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern)
        # Python's own expressions know no \p{}, but are faster where all letters and numbers can be listed
        latin = [chr(c) for c in range(256)]
        letters, numbers = ("".join(c for c in latin if category(c)[0] == kind) for kind in "LN")
        self.latin = re.compile(pattern.replace(r"\p{L}", letters).replace(r"\p{N}", numbers))
        self.whole = ["\x1c", "\x1d", "\x1e", "\x1f", "Σ", "İ", *(t["content"] for t in spec["added_tokens"])]
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """The pieces that the tokenizer would cut ``text`` into."""
        if any(map(text.__contains__, self.whole)):
            return [text]
        text = normalize("NFC", text).lower()
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.pattern.findall(text)
        return self.latin.findall(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every whole text, without special tokens at its ends."""
        pieces = [self.pieces(text) for text in texts]
        if len(self.known) > CACHE_PIECES:
            self.known.clear()
        new = list(set().union(*pieces) - self.known.keys())
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = array(self.dtype.char, found.ids).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, some)), self.dtype) for some in pieces]


@lru_cache(maxsize=2)
def load(path: str) -> WordTokenizer:
    """The tokenizer at ``path``, kept by each Python worker."""
    keep_long_lived()
    return WordTokenizer(path)


def sequence_schema(length: int, dtype: np.dtype) -> pa.Schema:
    kind = pa.uint16() if dtype.itemsize == 2 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Packs ids into sequences and writes them batch by batch."""

    def __init__(self, file, length: int, dtype: np.dtype):
        self.schema, self.length, self.dtype = sequence_schema(length, dtype), length, dtype
        self.writer = pa.ipc.new_file(file, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = self.total = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= BATCH_SEQUENCES * self.length:
            self.flush()

    def flush(self, last: bool = False) -> None:
        """Write all whole batches; at the end also the rest, filled up to a whole sequence."""
        ids, size = np.concatenate([np.empty(0, self.dtype), *self.waiting]), BATCH_SEQUENCES * self.length
        end = len(ids) if last else len(ids) // size * size
        for start in range(0, end, size):
            some = ids[start : min(start + size, end)]
            filling = -len(some) % self.length
            columns = [np.pad(some, (0, filling)), np.pad(np.ones(len(some), bool), (0, filling))]
            self.writer.write_batch(
                pa.RecordBatch.from_arrays(
                    [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns], schema=self.schema
                )
            )
        self.waiting, self.held = [ids[end:].copy()], len(ids) - end

    def close(self) -> None:
        self.flush(last=True)
        self.writer.close()


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> None:
    """Write the ids of ``docs`` (doc_id, text) below ``path``.

    Every document is its text's ids and then ``end_id``; a null or empty text
    is the end id alone.  Rows are ordered by doc_id (nulls first); repeated
    ids are all kept, in order of their text.  A task that is run again writes
    a new file, and only the table of places says which files count, so lost
    executors leave no half-written or repeated data behind.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load(tokenizer)
        part = TaskContext.get().partitionId()
        folder, base = open_folder(path)
        folder.create_dir(f"{base}/sequences")
        name = f"sequences/{part:06d}-{uuid.uuid4().hex}.arrow"
        end = np.array([end_id], words.dtype)
        sequences = None
        for batch in batches:
            if sequences is None:
                file = folder.open_output_stream(f"{base}/{name}")
                sequences = SequenceWriter(file, sequence_length, words.dtype)
            starts, sizes = [], []
            for ids in words.encode([t or "" for t in batch.column("text").to_pylist()]):
                starts.append(sequences.total)
                sizes.append(len(ids) + 1)
                sequences.add(ids)
                sequences.add(end)
            n = len(starts)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "part": pa.array([part] * n, pa.int32()),
                    "file": [name] * n,
                    "start_in_file": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()),
                }
            )
        if sequences:
            sequences.close()
            file.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    places = ordered.mapInArrow(write, f"doc_id {kind}, part int, file string, start_in_file long, n_tokens long")
    places.write.parquet(f"{path}/documents")


class SequenceReader:
    """Random access to one sequence file."""

    def __init__(self, path: str, file: str):
        folder, base = open_folder(path)
        local = folder.type_name == "local"
        self.file = pa.memory_map(f"{base}/{file}") if local else folder.open_input_file(f"{base}/{file}")
        self.reader = pa.ipc.open_file(self.file)
        self.batch_ids = BATCH_SEQUENCES * self.reader.schema.field("ids").type.list_size
        self.current: tuple[int, np.ndarray] = (-1, np.empty(0))

    def __enter__(self) -> SequenceReader:
        return self

    def __exit__(self, *failure) -> None:
        self.file.close()

    def batch(self, number: int) -> np.ndarray:
        if self.current[0] != number:
            self.current = number, self.reader.get_batch(number).column("ids").flatten().to_numpy()
        return self.current[1]

    def ids(self, start: int, size: int) -> np.ndarray:
        first, last = start // self.batch_ids, (start + size - 1) // self.batch_ids
        found = [
            self.batch(n)[max(0, start - n * self.batch_ids) : start + size - n * self.batch_ids]
            for n in range(first, last + 1)
        ]
        return found[0] if len(found) == 1 else np.concatenate(found)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files below ``path``: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it, over all files.
    ``ids`` is binary, four little-endian bytes for each id.
    """
    places = spark.read.parquet(f"{path}/documents")
    files = places.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    # one row of two numbers for each file of many megabytes, so it is small beside any corpus
    placed = places.join(F.broadcast(files), "part")
    placed = placed.select("doc_id", "file", "start_in_file", "n_tokens", (F.col("before") + F.col("start_in_file")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            found = []
            for file, start, size in zip(*(batch.column(c).to_pylist() for c in ("file", "start_in_file", "n_tokens"))):
                if file != name:
                    if reader:
                        reader.file.close()
                    name, reader = file, SequenceReader(path, file)
                found.append(reader.ids(start, size).astype("<u4").tobytes())
            columns = {c: batch.column(c) for c in ("doc_id", "start", "n_tokens")}
            yield pa.RecordBatch.from_pydict(columns | {"ids": pa.array(found, pa.binary())})
        if reader:
            reader.file.close()

    kind = places.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids binary")
