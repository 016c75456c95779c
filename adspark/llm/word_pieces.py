"""Counting greedy word pieces in linear time, without building the pieces.

The vocabulary becomes one trie for pieces that begin a word and one for
pieces inside words. Each trie node has a failure link to the node that
matching continues from once no longer piece fits, and the number of pieces
that are complete by then. A word's count is the sum over the links taken, so
each character is read once (Song et al., "Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.bpe import byte_symbols
from adspark.llm.pieces import Remembered
from adspark.session import ship_package

WORD = re.compile(r"\w+|[^\w\s]")


class PieceCounter:
    """Counts the longest-match-first pieces of words, given as characters that stand for their UTF-8 bytes."""

    def __init__(self, beginnings: Iterable[str], insides: Iterable[str]):
        # Nodes are numbers; 0 begins a word and 1 continues one.
        self.step: dict[tuple[int, str], int] = {}
        whole, level = [False, False], []
        for root, pieces in ((0, beginnings), (1, insides)):
            for piece in pieces:
                node = root
                for depth, char in enumerate(piece):
                    after = self.step.get((node, char))
                    if after is None:
                        after = self.step[node, char] = len(whole)
                        whole.append(False)
                        while len(level) <= depth:
                            level.append([])
                        level[depth].append((node, char, after))
                    node = after
                whole[node] |= node > 1
        self.fail, self.done = [-1] * len(whole), [0] * len(whole)
        for node, char, after in (edge for edges in level for edge in edges):
            if whole[after]:
                self.fail[after], self.done[after] = 1, 1
                continue
            link, count = self.fail[node], self.done[node]
            while link >= 0 and (link, char) not in self.step:
                count += self.done[link]
                link = self.fail[link]
            if link >= 0:
                self.fail[after], self.done[after] = self.step[link, char], count

    def count(self, word: str) -> int:
        """The number of pieces; 1, for the unknown token, if the pieces don't cover the word."""
        node, total = 0, 0
        for char in word:
            while (after := self.step.get((node, char))) is None:
                if self.fail[node] < 0:
                    return 1
                total += self.done[node]
                node = self.fail[node]
            node = after
        while node != 1:
            if self.fail[node] < 0:
                return 1
            total += self.done[node]
            node = self.fail[node]
        return total


def byte_pieces(spec: str) -> tuple[list[str], list[str]]:
    """Pieces that begin and that continue words, of a byte-level tokenizer file.

    There a piece that follows a space begins a word, and any other continues
    one. Each single byte may begin a word too, so no word is unknown.
    """
    space = next(c for c, b in byte_symbols().items() if b == 32)
    symbols = byte_symbols()
    plain = lambda token: "".join(chr(symbols[c]) for c in token)
    vocab = json.loads(spec)["model"]["vocab"]
    return [plain(t[1:]) for t in vocab if t[0] == space and t != space] + [chr(b) for b in range(256)], [plain(t) for t in vocab if t[0] != space]


@functools.lru_cache(maxsize=2)
def _counts(spec: str) -> Remembered:
    """Number of words and pieces of each string without white space."""
    count = Remembered(PieceCounter(*byte_pieces(spec)).count)

    def both(chunk: str) -> int:
        words = WORD.findall(chunk)
        return len(words) << 32 | sum(count[w.encode().decode("latin-1")] for w in words)

    return Remembered(both)


def count_tokens(docs: DataFrame, vocabulary: str | Path, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_tokens)``: words and greedy word pieces of each whole text, one row per row.

    Words are runs of letters, digits and underscores, and single other
    characters; ``vocabulary`` is the path of a byte-level tokenizer file,
    read on the driver. A null or blank text has no words.
    """
    ship_package(docs.sparkSession)
    spec = Path(vocabulary).read_text(encoding="utf-8")
    schema = docs.select(F.col(id_col), F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_tokens")).schema

    def run(batches):
        known = _counts(spec)
        for batch in batches:
            # A sum can't overflow into the words' half: a text has less than 2**32 characters.
            sums = [sum(map(known.__getitem__, (text.as_py() or "").split())) for text in batch["text"]]
            columns = [batch["id"], pa.array([s >> 32 for s in sums]), pa.array([s & 0xFFFFFFFF for s in sums])]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "n_tokens"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)
