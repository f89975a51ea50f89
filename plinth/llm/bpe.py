"""Byte-pair encoding and decoding with a given vocabulary.

A word is encoded without replaying its merges.  An Aho-Corasick automaton
over the vocabulary finds the longest token at a position, and a table leads
from each token to the next shorter one that begins alike.  The encoder takes
the longest and goes back to a shorter one when a pair of neighbours could
not stand side by side in a merged word.  Whether
a pair can is read from the order of the merges, and remembered.  A position
that has failed is never tried again, so the time is linear in the word.

Decoding looks every id up in one buffer that holds all tokens end to end,
with a table of offsets.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import tables

# Stands for the end of a word inside the automaton; it never occurs in byte symbols.
_END = "\n"
_NEVER = 1 << 60
# Results leave Python after so many rows, since they take several times the memory of the texts.
_ROWS_AT_ONCE = 500
# str.split() also splits on these four, which Unicode doesn't count as white space.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACES = regex.compile(r"\p{White_Space}+")


class _Remembered(dict):
    """A dict that computes missing values.  When it is full it keeps those used since it was last full."""

    def __init__(self, compute, limit: int):
        self.compute, self.limit, self.older = compute, limit // 2, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) < 100:
            self[key] = value
        return value


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class OffsetTable:
    """Byte strings by number, held in one buffer."""

    def __init__(self, entries: list[bytes]):
        self.sizes = np.array([len(e) for e in entries], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]]).astype(np.int64)
        self.buffer = np.frombuffer(b"".join(entries), np.uint8)

    def join(self, numbers: np.ndarray) -> bytes:
        """The entries of ``numbers`` end to end."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        if not len(ends):
            return b""
        at = np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends + sizes, sizes)
        return self.buffer[at].tobytes()


class Codec:
    """Encoder and decoder for a lower-casing, word-end-marking BPE vocabulary in JSON.

    ``remembered`` bounds the words and the pieces that are kept in memory,
    and half of it the pairs, about 100 MB at 250,000; it changes speed,
    never results.
    """

    def __init__(self, spec: dict, remembered: int = 250_000):
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._words = _Remembered(self._encode_word, remembered)
        self._pieces_known = _Remembered(self._encode_piece, remembered)
        self._compatible = _Remembered(lambda pair: self._survives(*pair), remembered // 2)
        self._byte = "".join(byte_symbols())
        self._pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self.rank[left, right] = rank
            self.parts.setdefault(whole, (left, right, rank))

        candidates: dict[str, int] = {}
        for token, i in vocab.items():
            made = self.parts.get(i)
            # A token that merging would never produce from its own letters is no candidate.
            if made is None or self._survives(made[0], made[1], made[2]):
                text = token[: -len(suffix)] + _END if token.endswith(suffix) and token != suffix else token
                candidates[text] = i
        self._automaton = ahocorasick.Automaton()
        for text, i in candidates.items():
            self._automaton.add_word(text, i)
        self._automaton.make_automaton()
        self._size = {i: len(text) for text, i in candidates.items()}
        self._widest = max(self._size.values())
        self._shorter: dict[int, int | None] = {}
        for text, i in candidates.items():
            alike = (candidates.get(text[:n]) for n in range(len(text) - 1, 0, -1))
            self._shorter[i] = next((t for t in alike if t is not None), None)

        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        ordered = [names.get(i, "") for i in range(max(names) + 1)]
        self.tokens = OffsetTable([f"{t} ".encode() for t in ordered])
        self.digits = OffsetTable([f"{i} ".encode() for i in range(len(ordered))])

    def _survives(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge before ``until`` joins letters across the border of two tokens.

        The two tokens that touch the border are followed back in time, the
        later made one first.  A pair is merged as soon as it stands there,
        unless one of the two is merged into its own side before.  Of equal
        merges the left one comes first.
        """
        left_gone = right_gone = until
        while True:
            across = self.rank.get((left, right), _NEVER)
            if across < until and across < left_gone and across <= right_gone:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[2] > b[2]):
                left, left_gone = a[1], a[2]
            else:
                right, right_gone = b[0], b[2]

    def _longest(self, text: str, at: int) -> int | None:
        """The longest token at a position.  Every byte is a token, so the first match starts there."""
        return next(self._automaton.iter_long(text[at : at + self._widest]), (0, None))[1]

    def _encode_piece(self, piece: str) -> bytes:
        """Packed ids of one piece between word borders."""
        text = piece.encode().decode("latin-1").translate(self._byte) + _END
        size, shorter, compatible = self._size, self._shorter, self._compatible
        path: list[int] = []
        ends, failed = [0], set()
        token = self._longest(text, 0)
        while ends[-1] < len(text):
            at = ends[-1]
            while token is not None and (at + size[token] in failed or (path and not compatible[path[-1], token])):
                token = shorter[token]
            if token is None:
                failed.add(at)
                ends.pop()
                token = shorter[path.pop()]
            else:
                path.append(token)
                ends.append(at + size[token])
                token = self._longest(text, ends[-1])
        return array("i", path).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Packed ids of a string without white space."""
        # One letter at a time: lower() alone would treat a sigma at the end of a word differently.
        plain = unicodedata.normalize("NFC", word).replace("\u03a3", "\u03c3").lower()
        return b"".join(map(self._pieces_known.__getitem__, self._pieces.findall(plain)))

    def encode(self, text: str) -> np.ndarray:
        packed = []
        for part in self._specials.split(text) if self._specials else [text]:
            if part in self.special:
                packed.append(np.array([self.special[part]], np.int32).tobytes())
            else:
                words = _SPACES.split(part) if _SEPARATORS.search(part) else part.split()
                packed += map(self._words.__getitem__, words)
        return np.frombuffer(b"".join(packed), np.int32)

    def forget(self) -> None:
        """Free the remembered words, pieces and pairs."""
        for known in (self._words, self._pieces_known, self._compatible):
            known.clear()
            known.older = {}
        pa.default_memory_pool().release_unused()

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's own strings, joined by one space (these vocabularies declare no decoder)."""
        return self.tokens.join(ids)[:-1].decode()


@lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    """One codec per Python worker and vocabulary."""
    return Codec(json.loads(spec))


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


class Tokenizer:
    """Encodes and decodes columns with the vocabulary file at ``path``, which only the driver reads."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as f:
            self._spec = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """array<int> of token ids; a null text counts as empty."""
        spec = self._spec

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            return _id_lists([codec(spec.value).encode(t.as_py() or "") for t in texts])

        # Evaluated once where it stands, however many expressions use the ids.
        return encoded.asNondeterministic()(text)

    def round_trip(self, text: Column) -> Column:
        """Struct of ``token_ids`` and the text ``decoded`` from them, in one pass through Python."""
        spec = self._spec

        @F.arrow_udf("struct<token_ids:array<int>,decoded:string>")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = codec(spec.value)
            try:
                for batch in batches:
                    for at in range(0, len(batch), _ROWS_AT_ONCE):
                        ids = [known.encode(t.as_py() or "") for t in batch[at : at + _ROWS_AT_ONCE]]
                        decoded = pa.array(map(known.decode, ids), pa.string())
                        yield pa.StructArray.from_arrays([_id_lists(ids), decoded], ["token_ids", "decoded"])
            finally:
                known.forget()  # the worker outlives the task

        return both.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text of an array of token ids."""
        spec = self._spec

        @F.arrow_udf("string")
        def decoded(arrays: pa.Array) -> pa.Array:
            return pa.array([codec(spec.value).decode(i.values.to_numpy(zero_copy_only=False)) if i.is_valid else None for i in arrays], pa.string())

        return decoded(ids)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, token_ids and decoded text of every row of ``docs``.

    A null or empty text has no tokens and decodes to an empty string.
    Repeated rows each get their own result.
    """
    tokenizer = Tokenizer(docs.sparkSession, vocabulary)
    return docs.select("doc_id", tokenizer.round_trip(F.col("text")).alias("_both")).select("doc_id", "_both.*")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text, to compare encodings without storing them."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of all documents.  ``vocabulary`` defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(tables.documents(spark, data_dir), path)
