"""Byte-pair encoding of whole texts and decoding back, for byte-level vocabularies.

A tokenizer file's vocabulary, merge ranks and added tokens are read once; the
encoding itself is done here. A word's symbols form a doubly linked list and
its adjacent pairs a priority queue by merge rank. The pair of the lowest rank
is merged first (the leftmost of equals); queue entries whose symbols have
changed since are skipped. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.llm.pieces import Remembered, pieces
from adspark.session import ship_package


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.cache
def _word_pattern() -> re.Pattern:
    """Splits text into contractions, runs of letters, of numbers and of other characters, and white space."""

    def ranges(kind: str) -> str:
        codes = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == kind]
        starts = [c for i, c in enumerate(codes) if i == 0 or codes[i - 1] != c - 1]
        ends = [c for i, c in enumerate(codes) if i + 1 == len(codes) or codes[i + 1] != c + 1]
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends, strict=True))

    letter, number = ranges("L"), ranges("N")
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        f" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


class BytePairCoder:
    """Encoder and decoder of one vocabulary, given as the text of a tokenizer JSON file.

    The file must describe a plain byte-level model: no normaliser, no prefix
    space and the usual split into words.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        split, model = spec["pre_tokenizer"] or {}, spec["model"]
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only byte-level vocabularies without normaliser and prefix space can be used")
        symbols, vocab = byte_symbols(), model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (a, b) in enumerate(merges):
            ranks[vocab[a]][vocab[b]] = rank
        #: For each left symbol, the function that gives its merge rank with a right one, or None. The last entry, -1, stands for no symbol.
        self.rank_of = [following.get for following in ranks]
        self.result = [vocab[a + b] for a, b in merges]
        self.first = [vocab[s] for s, _ in sorted(symbols.items(), key=lambda x: x[1])]
        self.text = {i: bytes(symbols[c] for c in token) for token, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text |= {i: token.encode() for token, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cut = re.compile("|".join(map(re.escape, longest_first))) if longest_first else None
        if any(re.search(r"\s", t) for t in self.added):
            raise ValueError("added tokens with white space can't be used")
        #: Whether words of letters, also with a mark behind them, can't hold an added token.
        self.whole = not any(t.rstrip(".,").isalpha() or not t.rstrip(".,") for t in self.added)
        self.words = Remembered(self._word)
        self.after_space = Remembered(self._after_space)

    def _word(self, word: str) -> bytes:
        """Token IDs of one word, by merging its bytes."""
        rank_of, result = self.rank_of, self.result
        ids = list(map(self.first.__getitem__, word.encode()))
        n = len(ids)
        ids.append(-1)
        # A queue entry holds a rank and a position in one number. Each symbol knows the entry that is valid for it and the next one.
        ranks = [rank_of[a](b) for a, b in zip(ids, ids[1:], strict=False)]
        valid = [None if rank is None else rank * n + i for i, rank in enumerate(ranks)]
        queue = [entry for entry in valid if entry is not None]
        valid.append(None)
        left, right = list(range(-1, n)), list(range(1, n + 2))
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i = entry % n
            if valid[i] != entry:
                continue
            j = right[i]
            ids[i] = merged = result[entry // n]
            ids[j], valid[j] = -1, None
            right[i] = j = right[j]
            left[j] = i
            rank = rank_of[merged](ids[j])
            valid[i] = None if rank is None else rank * n + i
            if rank is not None:
                heapq.heappush(queue, valid[i])
            if (h := left[i]) >= 0:
                rank = rank_of[ids[h]](merged)
                valid[h] = None if rank is None else rank * n + h
                if rank is not None:
                    heapq.heappush(queue, valid[h])
        return array("I", [i for i in ids if i >= 0]).tobytes()

    def _after_space(self, piece: str) -> bytes:
        """Token IDs of a piece and the space before it; letters are one word, and a single mark behind them is another."""
        if self.whole and piece.isalpha():
            return self._word(" " + piece)
        if self.whole and piece[-1:] in (".", ",") and piece[:-1].isalpha():
            return self.after_space[piece[:-1]] + self.words[piece[-1]]
        return self._piece(" " + piece)

    def _piece(self, piece: str) -> bytes:
        ids, at = [], 0
        for special in self.cut.finditer(piece) if self.cut else ():
            ids += map(self.words.__getitem__, _word_pattern().findall(piece[at : special.start()]))
            ids.append(self.added[special[0]].to_bytes(4, "little"))
            at = special.end()
        ids += map(self.words.__getitem__, _word_pattern().findall(piece[at:]))
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """The text's token IDs as little-endian unsigned 32-bit integers."""
        parts = pieces(text)
        start = self._piece(next(parts)[0])
        return start + b"".join(b"".join(map(self.after_space.__getitem__, part)) for part in parts)

    def decode(self, ids: bytes) -> str:
        """The text of token IDs; bytes that aren't UTF-8 become U+FFFD, unknown IDs give nothing."""
        known, ids = self.text, np.frombuffer(ids, "<u4")
        parts = (ids[i : i + 100_000].tolist() for i in range(0, len(ids), 100_000))
        text = b"".join(b"".join([known.get(i, b"") for i in part]) for part in parts)
        return text.decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def coder(spec: str) -> BytePairCoder:
    """One coder per worker process and vocabulary; its memory of words serves later tasks too."""
    return BytePairCoder(spec)


def _with_columns(df: DataFrame, values: Column, make, without: Sequence[str] = (), **added: str) -> DataFrame:
    """``df`` with ``added`` columns (name and type), for which ``make`` gives one list each from ``values``.

    Existing columns of these names are replaced, those in ``without`` dropped.
    """
    given = df.select("*", values.alias("__in")).drop(*added, *without)
    schema = given.drop("__in").select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema

    def run(batches):
        for batch in batches:
            keep = batch.drop_columns(["__in"])
            # Few texts at a time, so that long ones aren't all held as token IDs at once.
            for at in range(0, len(batch), 500):
                columns = make(batch["__in"].slice(at, 500))
                new = [pa.array(c, pa.binary() if kind == "binary" else pa.string()) for c, kind in zip(columns, added.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([*keep.slice(at, 500).columns, *new], [*keep.schema.names, *added])

    ship_package(df.sparkSession)
    return given.mapInArrow(run, schema)


def encode_texts(
    docs: DataFrame, vocabulary: str | Path, text_col: str = "text", out_col: str = "ids", decoded_col: str | None = None
) -> DataFrame:
    """Replaces the text column with ``out_col``: token IDs as little-endian unsigned 32-bit integers (binary).

    ``vocabulary`` is the path of the tokenizer file, read on the driver. Added
    tokens in a text get their own IDs. A null text has no tokens. With
    ``decoded_col`` the text that the IDs stand for is added too.
    """
    spec = Path(vocabulary).read_text(encoding="utf-8")

    def make(texts):
        ids = [coder(spec).encode(x.as_py() or "") for x in texts]
        return [ids] if decoded_col is None else [ids, [coder(spec).decode(i) for i in ids]]

    added = {out_col: "binary"} | ({} if decoded_col is None else {decoded_col: "string"})
    return _with_columns(docs, F.col(text_col).cast("string"), make, [text_col], **added)


def decode_texts(docs: DataFrame, vocabulary: str | Path, ids_col: str = "ids", out_col: str = "text") -> DataFrame:
    """Adds ``out_col``, the text of the token IDs that ``encode_texts`` gives; null IDs give an empty text."""
    spec = Path(vocabulary).read_text(encoding="utf-8")
    return _with_columns(docs, F.col(ids_col), lambda ids: [[coder(spec).decode(x.as_py() or b"") for x in ids]], **{out_col: "string"})
