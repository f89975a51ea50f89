"""Personal data: known formats, and identifiers learned from the words around them.

E-mail addresses, IP addresses, card and phone numbers are found by their
format.  They seed a search for identifiers of other shapes.  The words
before a seed make lexical patterns, such as "reach me at _".  A second pass
takes whatever fills the slot of such a pattern anywhere in the corpus.
Patterns and the strings in their slots form a graph.  Scores pass back and
forth: a pattern is as good as the share of known identifiers, of all kinds,
among its strings, and a string as good as its best pattern.  Strings in
patterns of high confidence are reported as personal data of the kind that
the pattern mostly holds.

In a large corpus some identifiers also follow everyday words, such as
"of the _".  A small part of the texts already shows that such patterns hold too
many other strings, so the search through all texts leaves them out.  They are
looked at again when identifiers learned elsewhere could make up for that.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import spans, tables
from plinth.operators import joins
from plinth.sources import storage

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"\S+")
# A word that goes on with a number begun before it, as in "555 123 4567".
_NUMBER_PART = re.compile(r"""[(+]?[0-9][0-9A-Z()./+-]*[\]>}"'.,;:!?]*""")
_ENDED = tuple(".,;:!?\"'>]}")
# Pattern hashes are marked in a map of this many bits.
_MAP_BITS = 1 << 23
_BUCKET_BITS = 1 << 15


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``local@domain``, found from each @ outwards so that long strings cost no more than their length."""
    free = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        if domain:
            while start > free and _LOCAL_PART.match(text, start - 1):
                start -= 1
            if start < at:
                yield start, domain.end()
                free = domain.end()
        at = text.find("@", max(at + 1, free))


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all identifiers with a known format, by kind and start."""
    found = [(*s, 0) for s in _emails(text)]
    if _DIGIT.search(text):
        found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), 2))
        if "+" in text:
            found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def _plain_words(text: str) -> list[str]:
    """The words of a text as patterns have them: in lower case, with 0 for each run of digits."""
    return _DIGITS.sub("0", text.lower()).split()


def _anchors(words: list[str], at: int) -> list[str]:
    """Patterns before word number ``at``: the two words there, and a label that ends in a colon."""
    found = [f"{words[at - 2]} {words[at - 1]} _"] if at > 1 else []
    return found + [f"{words[at - 1]} _"] if at and words[at - 1][-1] == ":" else found


def seeds(text: str | None) -> list[tuple[str, str, int]]:
    """(pattern, string, kind) of every identifier with a known format."""
    base = known_formats(text or "")
    if not base:
        return []
    words, starts = _plain_words(text), [m.start() for m in _WORD.finditer(text)]
    return [(a, text[s:e], k) for s, e, k in base for a in _anchors(words, bisect_right(starts, s) - 1)]


def _filler(text: str, words: list[tuple[int, int]], at: int) -> tuple[int, int]:
    """Span of what fills a slot: one word, or all words of a number, without marks around it."""
    start, end = words[at]
    while at + 1 < len(words):
        word = text[words[at][0] : end]
        following = text[slice(*words[at + 1])]
        if word.endswith(_ENDED) or not (_DIGIT.search(word) or word.isupper()) or not _NUMBER_PART.fullmatch(following):
            break
        at += 1
        end = words[at][1]
    while start < end:
        first, last = text[start], text[end - 1]
        if last in "\"'>]}.,;:!?" or (last == ")" and text.find("(", start, end) < 0):
            end -= 1
        elif first in "\"'<[{" or (first == "(" and text.find(")", start, end) in (-1, end - 1)):
            start += 1
        else:
            break
    return start, end


def mentions(text: str, base: list[tuple[int, int, int]], known: np.ndarray, strings: np.ndarray | None = None) -> list[tuple]:
    """(start, end, kind or -1, string, patterns) of what fills the slots of the patterns marked in ``known``.

    With ``strings``, only of the strings marked there.
    """
    plain = _plain_words(text)
    hashes = np.fromiter(map(crc32, map(str.encode, plain)), np.int64, len(plain))
    slots = set((np.flatnonzero(_marked(known, hashes[:-1], hashes[1:])) + 2).tolist())
    if ":" in text:
        labels = np.array([i for i, w in enumerate(plain) if w[-1] == ":"], np.int64)
        slots.update((labels[_marked(known, hashes[labels], crc32(b"_"))] + 1).tolist())
    slots.discard(len(plain))
    if not slots:
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    taken = sorted(base)
    # The furthest end of all known identifiers up to each one.
    reach = np.maximum.accumulate([e for _, e, _ in taken]) if taken else []
    found = []
    for at in sorted(slots):
        start, end = _filler(text, words, at)
        first = bisect_right(reach, start)
        if first < len(taken) and taken[first][0] < end:
            start, end, kind = taken[first]
        else:
            kind = -1
        if start < end and (strings is None or _marked(strings, crc32(text[start:end].encode()), 0)):
            found.append((start, end, kind, text[start:end], _anchors(plain, at)))
    return found


def _marked(known: np.ndarray, first: np.ndarray | int, second: np.ndarray | int) -> np.ndarray:
    """Whether the map has the bits of patterns, given the hashes of their first two words, or of a string and 0."""
    bits = (31 * first + second) % _MAP_BITS
    return (known[bits >> 3] >> (bits & 7) & 1).astype(bool)


def pattern_map(patterns: DataFrame) -> np.ndarray:
    """A map of ``_MAP_BITS`` bits, one megabyte however many patterns there are, with a bit set for each pattern.

    Patterns that share a bit with a wanted one are sorted out later by an exact join.
    """
    first, second = (F.crc32(F.split_part("pattern", F.lit(" "), F.lit(n)).cast("binary")) for n in (1, 2))
    return _map_of(patterns, 31 * first + second)


def string_map(strings: DataFrame) -> np.ndarray:
    """A map like that of :func:`pattern_map` for the column ``string``."""
    return _map_of(strings, 31 * F.crc32(F.col("string").cast("binary")))


def _map_of(rows: DataFrame, number: Column) -> np.ndarray:
    bit = number % _MAP_BITS + 1  # Spark's bitmaps count from 1
    buckets = rows.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    known = np.zeros(_MAP_BITS // 8, np.uint8)
    size = _BUCKET_BITS // 8
    for row in buckets.collect():
        known[(row.bucket - 1) * size : row.bucket * size] = np.frombuffer(row.bits, np.uint8)
    return known


_MENTION = "start:int,end:int,kind:int,string:string,patterns:array<string>"
_MENTION_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("string", pa.string()), ("patterns", pa.list_(pa.string()))]))


def _seeds_of(text: Column) -> Column:
    @F.arrow_udf("array<struct<pattern:string,string:string,kind:int>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("pattern", "string", "kind"), s)) for s in seeds(t.as_py())] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("pattern", pa.string()), ("string", pa.string()), ("kind", pa.int32())])))

    return found.asNondeterministic()(text)


def _scanned(text: Column, known: Broadcast, strings: Broadcast | None = None) -> Column:
    """Struct of ``base`` spans and ``mentions`` of a text column."""

    @F.arrow_udf(f"struct<base:{spans.SPANS},mentions:array<struct<{_MENTION}>>>")
    def found(texts: pa.Array) -> pa.Array:
        base, slots = [], []
        wanted = strings.value if strings else None
        for text in texts:
            text = text.as_py() or ""
            base.append(known_formats(text))
            slots.append([dict(zip(("start", "end", "kind", "string", "patterns"), m)) for m in mentions(text, base[-1], known.value, wanted)])
        return pa.StructArray.from_arrays([spans.to_arrow(base), pa.array(slots, _MENTION_TYPE)], ["base", "mentions"])

    return found.asNondeterministic()(text)


@dataclass(frozen=True)
class Learning:
    """When a pattern counts as evidence."""

    rounds: int = 3
    # Distinct known identifiers that a pattern must surround.
    min_seeds: int = 5
    # Share of known or learned identifiers among all strings that it surrounds.
    min_confidence: float = 0.8
    # One text in this many is searched first, for patterns that surround too many other strings.
    first_texts: int = 64


def promising_patterns(support: DataFrame, strings: DataFrame, learning: Learning = Learning()) -> DataFrame:
    """``pattern`` of every pattern that may still reach the confidence wanted.

    ``support`` has each pattern with the identifiers that it stands before,
    ``strings`` with some or all of the strings in its slot, both without repeats.
    A pattern that fails here also fails with all its strings.
    """
    count = F.count(F.lit(1))
    found = support.groupBy("pattern").agg(count.alias("seeds")).filter(F.col("seeds") >= learning.min_seeds)
    found = found.join(strings.groupBy("pattern").agg(count.alias("n")), "pattern", "left")
    return found.filter(F.col("n").isNull() | (F.col("seeds") >= learning.min_confidence * F.col("n"))).select("pattern")


def learned_patterns(mentions: DataFrame, base: DataFrame, learning: Learning = Learning()) -> tuple[DataFrame, DataFrame]:
    """Patterns whose slots hold almost only identifiers, and the strings learned from them.

    Both come with the ``kind`` that most identifiers of the pattern have.
    ``mentions`` has pattern and string, ``base`` the string and kind of the
    identifiers of known format.  Each round scores the patterns from the
    strings known so far, then adds the strings of good patterns to those known.
    """
    edges = storage.durable(mentions.select("pattern", "string").distinct())
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))
    known = base
    for _ in range(learning.rounds):
        found = joins.lookup(edges, known, "string")
        support = found.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("seeds"))
        support = support.groupBy("pattern").agg(F.sum("seeds").alias("seeds"), F.max_by("kind", F.struct("seeds", "kind")).alias("kind"))
        good = support.filter(F.col("seeds") >= learning.min_seeds).join(sizes, "pattern")
        patterns = storage.durable(good.filter(F.col("seeds") >= learning.min_confidence * F.col("n")).select("pattern", "kind"))
        reached = joins.lookup(edges, patterns, "pattern").select("string", "kind")
        # Identifiers of known format keep their kind.
        new = storage.durable(reached.groupBy("string").agg(F.max("kind").alias("kind")).join(known, "string", "left_anti"))
        if new.isEmpty():
            break
        known = storage.durable(known.union(new))
    return patterns, known.join(base, "string", "left_anti")


def _slots(rows: DataFrame, *key: str) -> DataFrame:
    """One row per pattern of each mention."""
    found = rows.select(*key, F.explode("mentions").alias("m"))
    return found.select(*key, "m.start", "m.end", "m.kind", "m.string", F.explode("m.patterns").alias("pattern"))


def personal_data(docs: DataFrame, learning: Learning = Learning()) -> DataFrame:
    """doc_id with ``base`` spans, and ``all`` spans including the learned ones, for every row of ``docs``.

    Spans are ordered by kind (positions in KINDS) and start.  A null text
    has none.  Rows that share a doc_id and a text get equal spans.
    """
    key, text, share = ["doc_id", "_text"], F.col("text"), docs.sparkSession.sparkContext.broadcast
    pairs = ["pattern", "string"]
    seen = docs.select(F.explode(_seeds_of(text)).alias("s")).select("s.*").groupBy(*pairs).agg(F.max("kind").alias("kind"))
    seen = storage.durable(seen)
    seeded = storage.durable(seen.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= learning.min_seeds).select("pattern"))
    base = storage.durable(joins.lookup(seen, seeded, "pattern").groupBy("string").agg(F.max("kind").alias("kind")))
    marked = share(pattern_map(seeded))
    first = docs.filter(F.xxhash64("text") % learning.first_texts == 0).select(_scanned(text, marked).alias("_s")).select("_s.*")
    first = storage.durable(_slots(first).select(*pairs).distinct())
    promising = storage.durable(promising_patterns(seen, first, learning))
    # What a pattern left out could add takes strings of an earlier round, so there are no more searches than rounds.
    for search in range(learning.rounds):
        scanned = _scanned(text, share(pattern_map(promising))).alias("_s")
        rows = storage.durable(docs.select("doc_id", F.xxhash64("text").alias("_text"), scanned).select(*key, "_s.*"))
        slots = _slots(rows, *key)
        patterns, learned = learned_patterns(slots, base, learning)
        if search + 1 == learning.rounds or learned.isEmpty():
            break
        again = docs.select(_scanned(text, marked, share(string_map(learned))).alias("_s")).select("_s.*")
        support = seen.select(*pairs).union(_slots(again).select(*pairs)).distinct()
        more = storage.durable(promising_patterns(support, first, learning))
        if more.join(promising, "pattern", "left_anti").isEmpty():
            break
        promising = more
    unknown = slots.filter("kind < 0").drop("kind", "string")
    span = F.struct("start", "end", "kind")
    new = joins.lookup(unknown, patterns, "pattern")
    new = new.groupBy(*key, "start", "end").agg(F.max("kind").alias("kind")).groupBy(*key).agg(F.collect_list(span).alias("new"))
    by_kind = lambda a, b: F.when(a["kind"] != b["kind"], a["kind"] - b["kind"]).otherwise(a["start"] - b["start"])
    both = F.when(F.col("new").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "new"), by_kind))
    return tables.joined(rows.select(*key, "base"), new, key, "left").select("doc_id", "base", both.alias("all"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per known format, a digest of those spans, and the list of all spans, for every document."""
    base = F.col("base")
    return personal_data(tables.documents(spark, data_dir)).select(
        "doc_id",
        *[spans.how_many(base, k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(spans.listed(base, KINDS), 256).alias("base_sha256"),
        spans.listed(F.col("all"), KINDS).alias("spans"),
    )
