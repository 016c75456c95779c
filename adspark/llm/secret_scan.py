"""Finding secrets in texts: assigned passwords and keys, access keys, long hex strings, and random strings.

A tokenizer's vocabulary holds what is common in text, so prose and names need
few tokens, while random strings need one for every two characters or so. A
long run of key characters with so few characters a token is reported, unless
it has the form of a digest, an identifier or a number.
"""

from __future__ import annotations

import base64
import functools
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.session import ship_package

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGNED = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Shorter runs are too short to tell a random string from an unusual name.
SHORTEST = 20
_RUN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
# Known harmless forms: hex digests from MD5 to SHA-512, digests of page resources, UUIDs, numbers in groups, and names that begin with a date.
_HARMLESS = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|sha(?:256|384|512)-[A-Za-z0-9+/]+=*"
    r"|(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|[0-9+/_=-]+"
    r"|[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-].*"
)
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def _encoding(ranks: str):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={})


def characters_per_token(text: str, ranks: str) -> float:
    """How many characters a token of ``text`` has on average; ``ranks`` is the text of a tiktoken file."""
    return len(text) / max(1, len(_encoding(ranks).encode_ordinary(text)))


def find_secrets(text: str, ranks: str, most: float = 1.8) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start and then by kind as in ``KINDS``.

    A random string has at most ``most`` characters a token, and counts where
    it doesn't overlap a span of another kind.
    """
    found = []
    if _ASSIGNED.search(text):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken, last = sorted(s[1:] for s in found), 0
    for run in _RUN.finditer(text):
        start, end = run.span()
        while last < len(taken) and taken[last][1] <= start:
            last += 1
        # Spans before ``last`` end before this run; of those after it, the first begins first.
        if (last == len(taken) or taken[last][0] >= end) and not _HARMLESS.fullmatch(run[0]) and characters_per_token(run[0], ranks) <= most:
            found.append(("random", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(docs: DataFrame, ranks: str | Path, text_col: str = "text", most: float = 1.8, redact: bool = False) -> DataFrame:
    """``docs`` with ``secrets``: the secrets in each whole text, none in a null or empty one.

    A span has its kind, start and end in code points, end exclusive. ``ranks``
    is the path of a tiktoken file, read on the driver. ``redact`` also replaces
    each secret in the text by ``[secret]``; overlapping ones become one. An
    existing column ``secrets`` is replaced.
    """
    ship_package(docs.sparkSession)
    table = Path(ranks).read_text(encoding="ascii")
    docs = docs.drop("secrets").withColumn(text_col, F.col(text_col).cast("string"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def redacted(text: str | None, spans: list) -> str | None:
        parts, last = [], 0
        for _, start, end in spans:
            if start >= last:
                parts += [text[last:start], "[secret]"]
            last = max(last, end)
        return "".join([*parts, text[last:]]) if spans else text

    def run(batches):
        for batch in batches:
            texts = batch[text_col].to_pylist()
            found = [find_secrets(t, table, most) if t else [] for t in texts]
            rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in found]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            if redact:
                columns[text_col] = pa.array(map(redacted, texts, found), pa.string())
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(rows, kind)], [*columns, "secrets"])

    return docs.mapInArrow(run, docs.withColumn("secrets", F.lit(None).cast("array<struct<kind:string,start:bigint,end:bigint>>")).schema)
