"""Secrets in text: known formats, and strings too random to be language.

Beside the known formats, every long unbroken string is a candidate.  A
window slides over its runs of one character class, and the Shannon entropy
of the window is kept up to date from the counts of the character that
leaves and the one that enters.  Where it exceeds the limit of the class,
the run is reported, unless the allow-list explains it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import spans, tables

# In the order in which equal positions are listed.
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
_LOG = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]

# re.A keeps "either case" to the letters A-Z.
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# Words and short numbers run together, as in "covid19vaccinenews": no letters alone between digits, no long run of consonants.
_JOINED_WORDS = re.compile(r"(?!.*(?:[b-df-hj-np-tv-xz]{5}|[0-9]{5}|(?<![a-z])[a-z]{1,3}(?![a-z]))).*", re.I)
_NOTHING = re.compile(r"(?!)")
# Character classes with the entropy, in bits, that a window of each must exceed, and runs of each that are
# harmless all the same.  The limits let through about 99 of 100 random strings of 20 characters in hexadecimal
# and one letter case; over 64 characters a random window has 4.1 bits on average.  Words have less.
CLASSES = (
    (re.compile(r"[0-9A-F]{20,}|[0-9a-f]{20,}"), 2.9, _NOTHING),
    (re.compile(r"[a-z0-9]{20,}"), 3.4, _JOINED_WORDS),
    (re.compile(r"[A-Z0-9]{20,}"), 3.3, _JOINED_WORDS),
    (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.75, _NOTHING),
)
# Strings that look random and aren't secret: words with joints, identifiers in paths, ordered alphabets.
ALLOWED = (
    re.compile(r"[^0-9]*|[^A-Za-z]*"),  # no digit, or nothing but digits
    re.compile(r"[A-Za-z]*[0-9]{1,4}"),  # a word with a number behind it
    re.compile(r"(?:[A-Za-z]{2,}[_/+=-]+|[0-9]{1,4}[_/+=-]+)*(?:[A-Za-z]*|[0-9]{1,4})"),  # words and short numbers with joints
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUID
    re.compile(r".*(?:abcdefgh|ABCDEFGH|01234567|12345678).*"),
    re.compile(r".*(?:example|sample|dummy|placeholder|xxxxx).*", re.I),
)


def entropies(text: str, window: int = WINDOW) -> Iterator[float]:
    """Shannon entropy, in bits, of every window of ``text``, by updating one set of counts."""
    logs = _LOG if window == WINDOW else [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    weight = 0.0  # sum of n * log2(n) over the counts
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        weight += logs[n + 1] - logs[n] if n < window else 0.0
        if i + 1 >= window:
            yield log2(window) - weight / window
            old = text[i + 1 - window]
            n = counts[old]
            counts[old] = n - 1
            weight += logs[n - 1] - logs[n]


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of secrets in a known format, by start and kind."""
    found = []
    # The quick tests in front leave out only texts without a match.
    if ":" in text or "=" in text:
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _allowed(text: str) -> bool:
    return any(a.fullmatch(text) for a in ALLOWED)


def _looks_random(text: str) -> bool:
    """Whether an unbroken string has a window of high entropy that the allow-list doesn't explain.

    A window within one part of a path is explained by that part only, so
    that a folder's name doesn't excuse the key behind it.  One that
    crosses a slash is explained by the whole string.
    """
    whole = _allowed(text)
    if whole and "/" not in text:
        return False
    parts: dict[int, bool] = {}
    for letters, limit, harmless in CLASSES:
        for run in letters.finditer(text):
            if harmless.fullmatch(run[0]):
                continue
            for at, entropy in enumerate(entropies(run[0]), run.start()):
                if entropy <= limit:
                    continue
                if text.find("/", at, at + WINDOW) >= 0:
                    explained = whole
                else:
                    start = text.rfind("/", 0, at) + 1
                    if start not in parts:
                        parts[start] = _allowed(text[start:].split("/", 1)[0])
                    explained = parts[start]
                if not explained:
                    return True
    return False


def random_strings(text: str) -> Iterator[tuple[int, int]]:
    """Spans of long strings with a window of high entropy, the allowed ones left out."""
    for m in CLASSES[-1][0].finditer(text):
        if _looks_random(m[0]):
            yield m.span()


def find_secrets(text: str | None) -> tuple[list, list]:
    """Spans in known formats, and those together with random strings outside them."""
    text = text or ""
    base = known_formats(text)
    found, at, reach = list(base), 0, -1
    for start, end in random_strings(text):
        while at < len(base) and base[at][0] < end:
            reach = max(reach, base[at][1])
            at += 1
        if reach <= start:
            found.append((start, end, 3))
    return base, sorted(found, key=lambda s: (s[0], s[2]))


def secret_spans(text: Column) -> Column:
    """Struct of ``base`` and ``all`` spans; kinds are positions in KINDS, ends are exclusive, both in code points."""

    @F.arrow_udf(f"struct<base:{spans.SPANS},all:{spans.SPANS}>")
    def found(texts: pa.Array) -> pa.Array:
        both = [find_secrets(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([spans.to_arrow([b[i] for b in both]) for i in (0, 1)], ["base", "all"])

    return found.asNondeterministic()(text)


def secrets_in(docs: DataFrame) -> DataFrame:
    """doc_id with base and all spans of every row of ``docs``; a null text has none, repeated rows have equal spans."""
    return docs.select("doc_id", secret_spans(F.col("text")).alias("_s")).select("doc_id", "_s.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per known format, a digest of those spans, and the list of all spans, for every document."""
    base = F.col("base")
    return secrets_in(tables.documents(spark, data_dir)).select(
        "doc_id",
        *[spans.how_many(base, k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])],
        F.sha2(spans.listed(base, KINDS), 256).alias("base_sha256"),
        spans.listed(F.col("all"), KINDS).alias("spans"),
    )
