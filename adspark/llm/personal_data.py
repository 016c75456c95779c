"""Finding personal data in texts, plain or disguised, with offsets into the original.

Plain e-mail addresses, IP addresses, card and phone numbers are found first.
Texts that normalising changes are then searched again. It undoes look-alike
letters and wide digits, invisible characters, ``(at)`` and ``dot``, digits and
plus written as words. Every replacement keeps the source span it came from, so what the same
detectors find in the normalised text is mapped back to source characters.
"""

from __future__ import annotations

import bisect
import functools
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.session import ship_package

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Both take a whole run of digits at a time, so long runs cost linear time.
_DOTTED = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic, Greek and Turkish letters that look like the Latin letter at the same place.
_LOOKALIKES = dict(zip("АВЕКМНОРСТХІЈЅасеорхуіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοѵıİ", "ABEKMHOPCTXIJSaceopxyijsdqwABEZHIKMNOPTYXoviI", strict=True))
_DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789", strict=True))
# Endings that make "name at host dot com" an address although it could be prose.
_ENDINGS = "|".join(
    (
        "com org net edu gov info eu uk ac ad ae af ag ai al ao aq ar au aw ax az ba bb bd bf bg bh bi bj bm bn bo br bs bt bw bz "
        "ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm dz ec ee eg er es et fi fj fk fm fo fr ga gb gd ge gf gg "
        "gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu ie il im io iq ir je jm jo jp ke kg kh ki km kn kp kr kw ky kz "
        "lb lc li lk lr ls lt lu lv ly mc md mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx mz na nc ne nf ng ni nl np nr nu nz "
        "om pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn sr ss st su sv sx sy sz "
        "tc td tf tg th tj tk tl tm tn tr tt tv tw tz ua ug us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw"
    ).split()
)
# Country endings that are common words; they count when the name or host has a digit, dot or hyphen.
_WORD_ENDINGS = "am|as|at|be|by|do|id|in|is|it|la|ma|me|my|no|pa|so|to"
_INVISIBLE = "\u00ad\u200b-\u200f\u2060\ufeff"
_DIGIT_WORD = "(?:zero|one|two|three|four|five|six|seven|eight|nine)"
_DOT = r"(?: *[\[({<] *(?:dot|\.) *[\])}>] *| +dot +)"
_HOST = rf"[a-z0-9-]+(?:(?:{_DOT}|\.)[a-z0-9-]+)*"
_DISGUISES = re.compile(
    r"(?P<at>(?<! ) *[\[({<] *(?:at|@) *[\])}>] *)"
    rf"|(?P<prose>(?<! ) +at +)(?={_HOST}{_DOT}(?:{_ENDINGS})\b)"
    rf"|(?P<unsure>(?<! ) +at +)(?={_HOST}{_DOT}(?:{_WORD_ENDINGS})\b)"
    rf"|(?<=[a-z0-9])(?P<dot>{_DOT})(?=[a-z0-9])"
    rf"|\b(?P<plus>plus *)(?={_DIGIT_WORD}\b|[0-9])"
    rf"|\b(?P<digit>{_DIGIT_WORD})(?![a-z])",
    re.IGNORECASE,
)
_UNSURE_HOST = re.compile(rf"({_HOST}){_DOT}(?:{_WORD_ENDINGS})\b", re.IGNORECASE)
_NAME = re.compile(r"(?:[a-z0-9_%+.-]| +dot +(?=[a-z0-9]))+\Z", re.IGNORECASE)
_SURE = re.compile(rf"[0-9.-]|{_DOT}", re.IGNORECASE)


def _is_address(text: str, start: int, end: int) -> bool:
    """Whether the name before or the host after an "at" has a digit, dot or hyphen."""
    name = _NAME.search(text, max(0, start - 64), start)
    return bool(name and (_SURE.search(name[0]) or _SURE.search(_UNSURE_HOST.match(text, end)[1])))


# Every match of the pattern above holds one of these, which are faster to look for.
_MARKS = ("[", "(", "{", "<", "dot", "plus")
_WHOLE_WORDS = {word: re.compile(rf"{word}(?![a-z])(?<=\b{word})") for word in _DIGIT_WORDS}


def _may_be_disguised(text: str) -> bool:
    low = text.lower()
    return any(mark in low for mark in _MARKS) or any(word in low and whole.search(low) for word, whole in _WHOLE_WORDS.items())


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of plain identifiers; those of a kind don't overlap."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield "email", start, found.end()
        last = found.end() if found else at + 1
        at = text.find("@", last)
    for found in _DOTTED.finditer(text):
        if "." in found[0] and all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found[0].split(".")):
            yield "ip", *found.span()
    for found in _DIGITS.finditer(text):
        if found.end() - found.start() >= 13:
            digits = found[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                yield "card", *found.span()
    for found in _PHONE.finditer(text):
        if 9 <= sum(map(found[0].count, "0123456789")) <= 15:
            yield "phone", *found.span()


@functools.lru_cache(maxsize=4096)
def _letter(char: str) -> str:
    if char in _LOOKALIKES:
        return _LOOKALIKES[char]
    if unicodedata.category(char) == "Nd":
        return str(unicodedata.digit(char))
    plain = unicodedata.normalize("NFKC", char)
    return "" if re.match(f"[{_INVISIBLE}]", char) else plain if len(plain) == 1 and plain.isascii() else char


class Normalised:
    """A text with disguises undone, which knows the source span of each of its characters."""

    def __init__(self, source: str):
        parts, spans, at = [], [], 0
        letters = {c: _letter(c) for c in set(source) if ord(c) > 127}
        letters = {ord(c): p for c, p in letters.items() if p != c}
        # Characters first: one to one, or dropped. Where some are dropped, positions are kept.
        self.kept = [i for i, c in enumerate(source) if letters.get(ord(c)) != ""] if "" in letters.values() else None
        self.changed = [i for i, c in enumerate(source) if ord(c) in letters] if letters else []
        text = source.translate(letters)
        shift = 0
        for found in _DISGUISES.finditer(text) if _may_be_disguised(text) else ():
            kind = found.lastgroup
            if kind == "unsure" and not _is_address(text, found.start(), found.end()):
                continue
            new = {"at": "@", "prose": "@", "unsure": "@", "dot": ".", "plus": "+"}.get(kind) or _DIGIT_WORDS[found[0].lower()]
            parts += [text[at : found.start()], new]
            spans.append((found.start() + shift, found.start(), found.end()))
            at = found.end()
            shift += 1 - (found.end() - found.start())
        self.text = "".join([*parts, text[at:]])
        self.spans, self.places = spans, [s[0] for s in spans]

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source span of a span of the normalised text, and whether anything in it was disguised."""

        def back(i: int) -> tuple[int, int]:
            k = bisect.bisect_right(self.places, i) - 1
            if k < 0:
                return i, i + 1
            place, a, b = self.spans[k]
            return (a, b) if i == place else (b + i - place - 1, b + i - place)

        a, b = back(start)[0], back(end - 1)[1]
        replaced = bisect.bisect_left(self.places, end) > bisect.bisect_left(self.places, start)
        if self.kept is not None:
            a, b = self.kept[a], self.kept[b - 1] + 1
        return a, b, replaced or bisect.bisect_left(self.changed, b) > bisect.bisect_left(self.changed, a)


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised), by kind as in ``KINDS`` and then by start.

    A disguised identifier counts unless a plain one covers it; where it only
    overlaps plain ones, they are parts of it, and both count.
    """
    found = [(kind, a, b, False) for kind, a, b in plain_spans(text)]
    normal = Normalised(text)
    if normal.changed or normal.spans:
        taken = sorted((a, b) for _, a, b, _ in found)
        # The furthest end so far: spans of different kinds may overlap.
        ends = []
        for _, b in taken:
            ends.append(max(b, ends[-1] if ends else 0))
        starts = [a for a, _ in taken]
        for kind, start, end in plain_spans(normal.text):
            a, b, disguised = normal.source(start, end)
            before = bisect.bisect_right(starts, a)
            if disguised and not (before and ends[before - 1] >= b):
                found.append((kind, a, b, True))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


SPANS = "array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>"


def personal_data(docs: DataFrame, text_col: str = "text", redact: bool = False) -> DataFrame:
    """``docs`` with ``spans``: the personal data in each whole text, none in a null or empty one.

    A span has its kind, start and end in code points (end exclusive), and
    whether it was disguised. ``redact`` also replaces each span in the text
    by its kind, as in ``[email]``; overlapping spans become one.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("spans").withColumn(text_col, F.col(text_col).cast("string"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    def redacted(text: str | None, spans) -> str | None:
        if not spans:
            return text
        parts, last = [], 0
        for name, a, b, _ in sorted(spans, key=lambda s: s[1:3]):
            if a >= last:
                parts += [text[last:a], f"[{name}]"]
            last = max(last, b)
        return "".join([*parts, text[last:]])

    def run(batches):
        for batch in batches:
            texts = batch[text_col].to_pylist()
            found = [find_spans(t) if t else [] for t in texts]
            rows = [[dict(zip(("kind", "start", "end", "disguised"), s, strict=True)) for s in spans] for spans in found]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            if redact:
                columns[text_col] = pa.array(map(redacted, texts, found), pa.string())
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(rows, kind)], [*columns, "spans"])

    return docs.mapInArrow(run, docs.withColumn("spans", F.lit(None).cast(SPANS)).schema)
