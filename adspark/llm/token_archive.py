"""Token-ID files with random access, written and read in parallel.

A file holds the token IDs of a run of documents in ascending ID order:

* independent Zstandard frames of little-endian unsigned 32-bit token IDs, a
  whole number of documents each, or part of a long one;
* a skippable frame with the compressed directory: per document its ID (signed
  64 bits), whether it has one, and its number of tokens;
* a skippable frame with the seek table of the Zstandard seekable format: per
  frame its compressed and plain size and the low 32 bits of the XXH64 of its
  plain content, then the number of frames, a descriptor and a magic number.

Any Zstandard reader can decompress the tokens of a whole file. This reader
takes the table at the end, and decompresses and verifies only the frames that
hold the documents asked for.
"""

from __future__ import annotations

import functools
import os
import re
import string
import struct
import uuid
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.bpe import byte_symbols
from adspark.llm.pieces import GAP, LONG, WIDE_GAP, stretches
from adspark.session import checkpoint_root, ship_package

FRAME_BYTES = 1 << 20
#: Pieces of text whose IDs a worker process remembers, about 250 bytes each.
REMEMBERED = 1_200_000
MARKS = string.punctuation
DIRECTORY_MAGIC, TABLE_MAGIC, END_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FILES = "file string, first_id bigint, docs bigint, tokens bigint"
DIRECTORY = np.dtype([("id", "<i8"), ("valid", "u1"), ("n", "<u8")])


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder given as a path or URI."""
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


class LibraryEncoder:
    """Token IDs by the tokenizers library, which gets each different piece of text once while it is remembered."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import json

        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(spec)
        split = spec["pre_tokenizer"] or {}
        byte_level = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        # Added tokens that cross a space, or that a word with marks behind it could hold.
        crossing = any(
            re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or (t["content"].rstrip(MARKS) or "a").isalpha() for t in spec["added_tokens"]
        )
        #: Other kinds of tokenizer may join text across spaces, and get whole texts.
        self.by_piece = byte_level and not spec["normalizer"] and not crossing
        self.tokenize = self.library.model.tokenize
        self.symbols = {byte: char for char, byte in byte_symbols().items()}
        #: IDs of pieces after a space, of words after a line end with that line end, and of marks after a word.
        self.known: dict[str, bytes] = {}
        self.lines: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        """IDs of letters after a space: one word, which goes to the library's model as it is, without search for word limits."""
        symbols = word.encode().decode("latin-1").translate(self.symbols)
        return array("I", [t.id for t in self.tokenize(symbols)]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self._ids(texts)
        cut = [stretches(text) for text in texts]
        out = [[ids] for ids in self._ids([next(parts) for parts in cut])]
        waiting, size = [], 0
        for ids, parts in zip(out, cut, strict=True):
            for part in parts:
                waiting.append((ids, part))
                size += len(part)
                if size > 4 * LONG:
                    self._append(waiting)
                    waiting, size = [], 0
        self._append(waiting)
        return [b"".join(ids) for ids in out]

    def _append(self, waiting: list[tuple[list[bytes], str]]) -> None:
        """Appends the IDs of each stretch of text. Arrow finds the different pieces and puts their IDs in place."""
        wide = [WIDE_GAP.search(part) is not None for _, part in waiting]
        for kind in set(wide):
            chosen = [w for w, k in zip(waiting, wide, strict=True) if k == kind]
            if kind:
                lists = pa.array([GAP.split(part) for _, part in chosen], pa.list_(pa.string()))
            else:
                lists = pc.split_pattern(pa.array([part for _, part in chosen], pa.string()), " ")
            found = lists.values.dictionary_encode()
            placed = pa.array(self._look_up(found.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(found.indices)
            _, ends, content = placed.buffers()
            limits = np.frombuffer(ends, np.int64)[lists.offsets.to_numpy()].tolist()
            content = memoryview(content or b"")
            for (ids, _), start, end in zip(chosen, limits, limits[1:], strict=False):
                ids.append(content[start:end])

    def _look_up(self, used: list[str]) -> list[bytes]:
        """The IDs of different pieces that follow a space; the library gets all new ones at once."""
        known, lines, marks = self.known, self.lines, self.marks
        found = list(map(known.get, used))
        new = [p for p, ids in zip(used, found, strict=True) if ids is None]
        if len(known) + len(lines) + len(marks) + 2 * len(new) > REMEMBERED:
            for memory in (known, lines, marks):
                memory.clear()
        # A single line end between words is a token of its own. Such pieces hardly recur, so only their words are kept.
        broken = {p: words for p in new if "\n" in p and p.split() == (words := p.split("\n"))}
        new = {words[0] for words in broken.values() if words[0] not in known}.union(p for p in new if p not in broken)
        after = list({w for words in broken.values() for w in words[1:] if w not in lines})
        lines.update(zip(after, self._ids(["\n" + w for w in after]), strict=True))
        # So are the marks after a word; only the word before them is encoded.
        marked, words, mixed = [], set(), []
        for p in new:
            if p.isalpha():
                words.add(p)
            elif (word := p.rstrip(MARKS)).isalpha():
                marked.append((p, word, p[len(word) :]))
            else:
                mixed.append(p)
        words.update(word for _, word, _ in marked if word not in known)
        behind = list({m for _, _, m in marked if m not in marks})
        marks.update(zip(behind, self._ids(behind), strict=True))
        known.update(zip(mixed, self._ids([" " + p for p in mixed]), strict=True))
        known.update((p, self._word(" " + p)) for p in words)
        known.update((p, known[word] + marks[m]) for p, word, m in marked)
        known.update((p, b"".join([known[words[0]], *map(lines.__getitem__, words[1:])])) for p, words in broken.items())
        found = [known[p] if ids is None else ids for p, ids in zip(used, found, strict=True)]
        for p in broken:
            del known[p]
        return found


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> LibraryEncoder:
    """One encoder per worker process and tokenizer."""
    return LibraryEncoder(spec)


class ArchiveWriter:
    """Writes one file; ``add`` takes the documents in order."""

    def __init__(self, stream):
        import zstandard

        self.stream, self.compress = stream, zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self.waiting, self.size, self.frames, self.docs = [], 0, [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id or 0, doc_id is not None, len(ids) // 4))
        if self.size and self.size + len(ids) > FRAME_BYTES:
            self._frame()
        for at in range(0, len(ids), FRAME_BYTES):
            self.waiting.append(ids[at : at + FRAME_BYTES])
            self.size += len(self.waiting[-1])
            if self.size >= FRAME_BYTES:
                self._frame()

    def _frame(self) -> None:
        import xxhash

        plain = b"".join(self.waiting)
        packed = self.compress(plain)
        self.stream.write(packed)
        self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._frame()
        directory = self.compress(np.array(self.docs, DIRECTORY).tobytes())
        self.stream.write(struct.pack("<II", DIRECTORY_MAGIC, len(directory)) + directory)
        # In the table the directory is a frame without content, so positions in the file add up.
        self.frames.append((len(directory) + 8, 0, 0))
        table = b"".join(struct.pack("<III", *f) for f in self.frames)
        end = struct.pack("<IBI", len(self.frames), 0x80, END_MAGIC)
        self.stream.write(struct.pack("<II", TABLE_MAGIC, len(table) + len(end)) + table + end)
        self.stream.close()


class ArchiveReader:
    """Reads one file; decompresses a frame when one of its documents is asked for."""

    def __init__(self, stream):
        import zstandard

        self.stream, self.decompress = stream, zstandard.ZstdDecompressor().decompress
        size = stream.size()
        frames, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != END_MAGIC:
            raise ValueError("not a token archive")
        table = np.frombuffer(self._read(size - 9 - 12 * frames, 12 * frames), "<u4").reshape(frames, 3)
        self.sums, sizes = table[:, 2], table[:, :2].astype(np.int64)
        self.at, self.plain = np.r_[0, np.cumsum(sizes[:, 0])], np.r_[0, np.cumsum(sizes[:, 1])]
        self.docs = np.frombuffer(self.decompress(self._read(self.at[-2] + 8, sizes[-1, 0] - 8)), DIRECTORY)
        self.starts = np.r_[0, np.cumsum(self.docs["n"].astype(np.int64))]
        self.held = (-1, b"")

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(int(at))
        return self.stream.read(int(size))

    def _frame(self, k: int) -> bytes:
        import xxhash

        if self.held[0] != k:
            plain = self.decompress(self._read(self.at[k], self.at[k + 1] - self.at[k]))
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.sums[k]:
                raise ValueError(f"frame {k} is damaged")
            self.held = (k, plain)
        return self.held[1]

    def tokens(self, i: int) -> bytes:
        """The token IDs of the file's i-th document."""
        start, end = 4 * self.starts[i], 4 * self.starts[i + 1]
        first = int(np.searchsorted(self.plain, start, "right")) - 1
        parts = []
        while start < end:
            plain = self._frame(first)
            parts.append(plain[start - self.plain[first] : end - self.plain[first]])
            start, first = self.plain[first + 1], first + 1
        return b"".join(parts)


def write_token_archive(
    docs: DataFrame, tokenizer: str | Path, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int | None = None
) -> DataFrame:
    """Encodes the texts into archive files in ``folder``, and returns the list of files in ID order.

    ``(file, first_id, docs, tokens, start)``: ``start`` is the number of
    tokens in all files before. ``end_id`` is appended to every document. A
    null text is empty; null IDs come first; rows with the same ID stand in
    the order of their texts. A task that runs again writes a new file, and
    only files in the list count.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    spec = Path(tokenizer).read_text(encoding="utf-8")
    end = b"" if end_id is None else struct.pack("<I", end_id)
    schema = pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("docs", pa.int64()), ("tokens", pa.int64())])

    def write(batches):
        writer = None
        for batch in batches:
            if writer is None and len(batch):
                system, root = file_system(folder)
                system.create_dir(root, recursive=True)
                name = f"tokens-{uuid.uuid4().hex}.zst"
                writer = ArchiveWriter(system.open_output_stream(f"{root}/{name}", compression=None))
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [x or "" for x in part["text"].to_pylist()]
                for doc_id, ids in zip(part["id"].to_pylist(), encoder(spec).encode(texts), strict=True):
                    writer.add(doc_id, ids + end)
        if writer:
            writer.close()
            first, total = writer.docs[0], sum(n for _, _, n in writer.docs)
            row = [[name], [first[0] if first[1] else None], [len(writer.docs)], [total]]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    files = texts.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, FILES).checkpoint()
    # One row per file: as many as the shuffle has partitions.
    rows = sorted(files.collect(), key=lambda r: (r["first_id"] is not None, r["first_id"] or 0))
    starts = np.cumsum([0, *(r["tokens"] for r in rows)]).tolist()
    return spark.createDataFrame([(*r, s) for r, s in zip(rows, starts, strict=False)], FILES + ", start bigint")


def read_token_archive(files: DataFrame, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """``(id, start, ids)`` of the documents in the listed files, or only of those with the IDs ``wanted``.

    ``start`` counts the tokens of all documents before; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    ship_package(files.sparkSession)
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches):
        system, root = file_system(folder)
        for batch in batches:
            for name, before in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with system.open_input_file(f"{root}/{name}") as stream:
                    reader = ArchiveReader(stream)
                    docs = reader.docs
                    take = np.arange(len(docs)) if wanted is None else np.flatnonzero(np.isin(docs["id"], wanted) & (docs["valid"] > 0))
                    for at in range(0, len(take), 500):
                        part = take[at : at + 500]
                        ids = pa.array(docs["id"][part], mask=docs["valid"][part] == 0)
                        tokens = pa.array([reader.tokens(i) for i in part], pa.binary())
                        yield pa.RecordBatch.from_arrays([ids, pa.array(before + reader.starts[part]), tokens], schema=schema)

    return files.select("file", "start").repartition(max(1, files.count())).mapInArrow(read, "id bigint, start bigint, ids binary")


def new_archive_folder(spark: SparkSession) -> str:
    """A fresh folder for an archive beside the session's checkpoints, which all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/token-archive-{uuid.uuid4().hex}"
