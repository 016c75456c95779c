"""Finding benchmark items in texts, also with other numbers, names or units.

Words become a template: numbers, names (capitalised inside a sentence) and
units of measure turn into typed placeholders. Windows of template words are
joined by hash; those that are mostly placeholders, and items shorter than a
window, by their real words. Along each alignment of a text with an item, a value of the
item must always stand for the same value of the text; else the likeness is
chance. What remains is a copy, word for word or with other parameters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.shingles import U, mix, utf8_arrays, window_hashes, words
from adspark.session import ship_package

#: Words that count as units of measure.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers "
    "mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes ml l litre litres liter liters gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees mph kmh watt watts volt volts"
)

_gap = np.ones(256, bool)
for _first, _last in ("09", "AZ", "az"):
    _gap[ord(_first) : ord(_last) + 1] = False
_gap[128:] = False
_unit_hashes = np.sort(words(np.frombuffer(UNITS.encode(), np.uint8), _gap)[0])

#: A filter of fixed size for window hashes: 2**24 bits, two for each hash.
FILTER_BITS = 24


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes >> U(64 - FILTER_BITS), hashes & U((1 << FILTER_BITS) - 1)


#: An item shorter than a window needs so many real words to be looked for with other numbers or units.
SHORT_PLAIN = 4


def template_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its own hash, its hash in the template, and its kind: 0 plain, 1 number, 2 name, 3 unit."""
    own, start, end = words(data, _gap)
    if not len(own):
        return own, own, np.zeros(0, int)
    first = data[start]
    stops = np.flatnonzero((data == 46) | (data == 33) | (data == 63) | (data == 10))
    opens = np.r_[True, np.searchsorted(stops, start[1:]) > np.searchsorted(stops, end[:-1])]
    second = data[np.minimum(start + 1, len(data) - 1)]
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    kinds = np.where((first >= 48) & (first <= 57), 1, np.where(capital & ~opens, 2, 0))
    at = np.minimum(np.searchsorted(_unit_hashes, own), len(_unit_hashes) - 1)
    kinds[(_unit_hashes[at] == own) & (kinds == 0)] = 3
    return own, np.where(kinds > 0, kinds.astype(np.uint64), own), kinds


def template_windows(own: np.ndarray, template: np.ndarray, slots: np.ndarray, width: int, least: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Per window its hash and whether it has at least ``least`` plain words; with fewer, the hash is that of its real words."""
    if len(own) < width:
        return own[:0], np.zeros(0, bool)
    count = np.r_[0, np.cumsum(slots)]
    plain = width - (count[width:] - count[:-width]) >= least
    hashes = mix(window_hashes(template, width), seed)
    return (hashes if plain.all() else np.where(plain, hashes, mix(window_hashes(own, width), seed + 1))), plain


def _windows(texts: DataFrame, width: int, wanted=None, lengths: tuple[int, ...] = ()) -> DataFrame:
    """``(id, at, plain, total, plain_total, length, hash, slots)`` per window of ``(id, text)``.

    ``slots`` has the hashes of the placeholders' words, none where the window's
    hash is that of its real words. Without ``wanted``, a text of fewer than
    ``width`` words is one window of its ``length``; else the first of all
    windows with the same words is listed as well, for each of the ``lengths``.
    """
    ship_package(texts.sparkSession)
    schema = texts.selectExpr("id", "0L at", "true plain", "0L total", "0L plain_total", "0L length", "0L hash", "array(0L) slots").schema

    def run(batches):
        table = wanted and np.unpackbits(np.frombuffer(wanted.value, np.uint8), bitorder="little").view(bool)

        def kept(hashes):
            if table is None:
                return np.arange(len(hashes))
            a, b = _bits(hashes)
            return np.flatnonzero(table[a] & table[b])

        for batch in batches:
            rows = {name: [] for name in schema.names}
            for i, text in enumerate(utf8_arrays(batch["text"])):
                own, template, kinds = template_words(text)
                slots = kinds > 0
                found, plain = template_windows(own, template, slots, width, width / 2, 3)
                keep = kept(found)
                rows["id"] += [i] * len(keep)
                rows["at"] += keep.tolist()
                rows["plain"] += plain[keep].tolist()
                rows["total"] += [len(found)] * len(keep)
                rows["plain_total"] += [int(plain.sum())] * len(keep)
                rows["length"] += [width] * len(keep)
                rows["hash"] += found[keep].view(np.int64).tolist()
                rows["slots"] += [own[k : k + width][slots[k : k + width]].view(np.int64) if plain[k] else [] for k in keep]
                template, slots = np.where(kinds == 2, own, template), slots & (kinds != 2)  # names are what short items ask about
                for length in lengths if table is not None else [len(own)] if 0 < len(own) < width else []:
                    short, steady = template_windows(own, template, slots, length, SHORT_PLAIN, 5 + 2 * length)
                    keep = kept(short)
                    _, first = np.unique(window_hashes(own, length)[keep], return_index=True)
                    for at in keep[first].tolist():
                        held = own[at : at + length][slots[at : at + length]].view(np.int64) if steady[at] else []
                        for name, x in zip(schema.names, (i, at, False, 1, 0, length, int(short[at : at + 1].view(np.int64)[0]), held), strict=True):
                            rows[name].append(x)
            if rows["id"]:
                columns = [batch["id"].take(pa.array(rows.pop("id"))), *(pa.array(v, pa.list_(pa.int64()) if k == "slots" else None) for k, v in rows.items())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return texts.mapInArrow(run, schema)


def _filter(items: DataFrame):
    """The broadcast filter of the items' window hashes; it has the same size for any number of items."""

    def bits(batches):
        for batch in batches:
            at = np.concatenate(_bits(batch["hash"].to_numpy().view(np.uint64))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.left_shift(np.int64(1), at & 63))], ["word", "bit"])

    found = items.select("hash").mapInArrow(bits, "word bigint, bit bigint").groupBy("word").agg(F.bit_or("bit").alias("bits"))
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for word, value in found.collect():
        table[word] = value
    return items.sparkSession.sparkContext.broadcast(table.tobytes())


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", width: int = 8, least_share: float = 0.5
) -> DataFrame:
    """``(id, item, windows, matched, share, verbatim)``: each text that holds ``least_share`` of an item's template windows.

    Windows that are mostly numbers, names or units count only where they are
    the same word for word; they are left out of ``windows`` and ``matched``
    where the share of the others is no smaller. An item of fewer than
    ``width`` words is one window. Its names must be the same, and only with four
    words besides numbers and units may it have others of these; so an item of
    one word matches every text with that word. ``verbatim`` is false when
    some number, name or unit was replaced. Null texts and items match
    nothing; rows with the same ID count as one text in parts.
    """
    pick = lambda df, key: df.select(F.col(key).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    items = _windows(pick(benchmark, item_col), width)
    lengths = tuple(sorted(r.length for r in items.where(F.col("length") < width).select("length").distinct().collect()))
    found = _windows(pick(docs, id_col), width, _filter(items), lengths).select("id", "at", "hash", "slots")
    items = items.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "plain", "total", "plain_total", "hash", F.col("slots").alias("item_slots"))
    joined = found.join(items, "hash").withColumn("pairs", F.arrays_zip("item_slots", "slots"))
    aligned = joined.groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("offset")).agg(
        F.max("total").alias("total"),
        F.max("plain_total").alias("plain_total"),
        F.collect_set(F.struct("item_at", "plain")).alias("places"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
    )
    # One value of the item stands for one value of the text.
    steady = aligned.where(F.size("pairs") == F.size(F.array_distinct("pairs.item_slots")))
    verbatim = F.forall("pairs", lambda p: p["item_slots"] == p["slots"])
    places = steady.select("id", "item", "total", "plain_total", verbatim.alias("verbatim"), F.explode("places").alias("place"))
    matches = places.groupBy("id", "item").agg(
        F.struct((F.count_distinct("place") / F.max("total")).alias("share"), F.lit(0).alias("plain"), F.max("total").alias("windows"), F.count_distinct("place").alias("matched")).alias("all"),
        F.struct(
            F.when(F.max("plain_total") > 0, F.count_distinct(F.when(F.col("place.plain"), F.col("place"))) / F.greatest(F.max("plain_total"), F.lit(1))).otherwise(0.0).alias("share"),
            F.lit(1).alias("plain"), F.max("plain_total").alias("windows"), F.count_distinct(F.when(F.col("place.plain"), F.col("place"))).alias("matched"),
        ).alias("others"),
        F.min("verbatim").alias("verbatim"),
    )
    return matches.withColumn("best", F.greatest("all", "others")).where(F.col("best.share") >= least_share).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.windows", "best.matched", "best.share", "verbatim"
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that hold a benchmark item; texts are told apart by content, so IDs may repeat or be null."""
    key = F.struct(F.xxhash64(text_col), F.length(text_col))
    keyed = docs.withColumn("__key", key)
    leaks = benchmark_matches(keyed.select("__key", text_col), benchmark.select("item_id", F.col("text").alias(text_col)), "__key", "item_id", text_col)
    return keyed.join(leaks.select("__key").distinct(), "__key", "left_anti").select(*docs.columns)
