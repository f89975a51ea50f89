"""Line-first quality rules: drop bad lines, then reject documents that lose too much.

Every line is judged by itself on its punctuation, on signs of site
navigation and on stock phrases.  What is left of the text decides about the
document.  Rules that look at the whole text (too short, too repetitive) are
counted beside them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import tables

SYMBOLS = "#*$%&|<>"
SEPARATORS = frozenset([b"|", b">", b"<", b"/", b"-", b"*", "»".encode(), "·".encode(), "•".encode(), "›".encode(), "→".encode()])
# Letters beyond ASCII are never punctuation here; these are the ASCII marks.
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
# Phrases of page furniture, in lower case.
STOCK_PHRASES = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy", "cookies to",
    "enable javascript", "follow us on", "log in to", "privacy policy", "read more", "share this",
    "sign up for", "skip to content", "subscribe to", "terms of service", "terms of use",
)
# Whole words only; a copyright notice and the start of a cookie notice belong to their phrase.
_STOCK = re.compile(
    r"(?<!\w)(?:(?:(?:©|\(c\)|copyright\b).{0,80}?)?\ball rights reserved|(?:(?:we|this site|this website) uses? )?cookies to|"
    + "|".join(p for p in STOCK_PHRASES if p not in ("all rights reserved", "cookies to"))
    + r")(?!\w)"
)
WINDOW = 8


@dataclass(frozen=True)
class Rules:
    """Thresholds.  A line fails when it exceeds one; a document when it breaks one of the last three."""

    # Share of punctuation among the characters of a line that aren't white space, two marks not
    # counted.  Prose stays below a tenth.
    max_marks: float = 0.2
    # Share of words that are nothing but a separator, in lines with at least two of them.
    max_separators: float = 0.2
    # Share of the words of a line that may belong to stock phrases; prose may mention one.
    max_stock_phrases: float = 0.4
    # Share of the words of a line that may repeat the word before them, in lines of 10 words or more.
    max_stutter: float = 0.4
    # Share of the words that a document may lose with its failed lines.
    max_lost: float = 0.5
    min_words: int = 20
    # Percentage of words that may stand in repeated eight-word windows.
    max_repeated_percent: int = 30


def line_fails(line: str, rules: Rules) -> bool:
    """Whether a line with at least one word breaks a line rule."""
    raw = line.encode()
    words = raw.split()
    solid = sum(map(len, words))
    marks = solid - len(b"".join(words).translate(None, MARKS))
    if marks > 2 + rules.max_marks * solid:
        return True
    separators = sum(w in SEPARATORS for w in words) if marks > 1 else 0
    if separators > 1 and separators > rules.max_separators * len(words):
        return True
    if len(words) >= 10 and sum(map(eq, words, words[1:])) > rules.max_stutter * len(words):
        return True
    lower = line.lower()
    if any(p in lower for p in STOCK_PHRASES):
        return sum(len(p.encode().split()) for p in _STOCK.findall(lower)) > rules.max_stock_phrases * len(words)
    return False


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in an eight-word window found twice or more in the text, the first one included."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint64)
    # Hashes of windows of 2, 4 and 8 words, each made from two halves.
    mixed = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    for half, factor in ((1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB), (4, 0xD6E8FEB86659FD93)):
        mixed = mixed[:-half] * np.uint64(factor) + mixed[half:]
        mixed ^= mixed >> np.uint64(32)
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # The few windows whose hashes meet are compared word by word.
    maybe = np.flatnonzero(np.isin(mixed, twice))
    windows = ids[maybe[:, None] + np.arange(WINDOW)].astype(np.int64)
    _, which, count = np.unique(windows, axis=0, return_inverse=True, return_counts=True)
    starts = maybe[count[which.reshape(-1)] > 1]
    step = np.zeros(len(words) + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + WINDOW, -1)
    return int((np.cumsum(step) > 0).sum())


def judge(text: str | None, rules: Rules = Rules()) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, clean_text)."""
    text = text or ""
    words = text.encode().split()
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, tables.WHITE_SPACE))
    n_symbols = sum(map(text.count, SYMBOLS))
    lines = text.split("\n")
    seen: set[str] = set()
    verdicts: dict[str, bool] = {}
    n_duplicates = lost = 0
    good = []
    for line in lines:
        if line.encode().split(None, 1):
            if line in seen:
                n_duplicates += 1
            else:
                seen.add(line)
                verdicts[line] = line_fails(line, rules)
            if verdicts[line]:
                lost += len(line.encode().split())
                continue
        good.append(line)
    n_repeated = repeated_words(words)
    failed = n_words < rules.min_words or 100 * n_repeated > rules.max_repeated_percent * n_words
    kept = not failed and lost <= rules.max_lost * n_words
    return n_words, word_chars, n_symbols, n_duplicates, n_repeated, failed, kept, "\n".join(good) if lost else text


VERDICT = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean,clean_text:string>"


def verdict(text: Column, rules: Rules = Rules()) -> Column:
    """The measures, the decision and the text without failed lines, as one struct column."""

    @F.arrow_udf(VERDICT)
    def judged(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(judge(t.as_py(), rules) for t in texts))) or [[]] * 8
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
        names = [f.split(":")[0] for f in VERDICT[7:-1].split(",")]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    # Evaluated once where it stands, however many fields are used.
    return judged.asNondeterministic()(text)


def judged_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """doc_id and all fields of ``verdict`` for every row of ``docs``.

    A null text counts as empty: no words, rejected, empty clean text.
    Repeated rows each get the same verdict.
    """
    return docs.select("doc_id", verdict(F.col("text"), rules).alias("_v")).select("doc_id", "_v.*")


@tables.keeping_columns("text", "n_chars")
def good_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The kept rows of ``docs`` without their failed lines; n_chars, if there, follows the text."""
    judged = docs.withColumn("_verdict", verdict(F.col("text"), rules)).filter("_verdict.kept")
    changed = F.col("_verdict.clean_text") != F.col("text")
    out = {"text": F.col("_verdict.clean_text")}
    if "n_chars" in docs.columns:
        out["n_chars"] = F.when(changed, F.length("_verdict.clean_text")).otherwise(F.col("n_chars"))
    return judged.withColumns(out).drop("_verdict")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and keep-or-reject decision of every document."""
    return judged_documents(tables.documents(spark, data_dir)).drop("clean_text")
