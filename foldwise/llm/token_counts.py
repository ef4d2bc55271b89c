"""Exact token counts of a byte-level BPE vocabulary at every prefix of a text.

Byte-pair encoding has one valid last token for every prefix of a string: the token that ends there
and stays unmerged next to the encoding of what precedes it. A dynamic programme over prefixes
therefore gives ``count[i] = count[i - len(last)] + 1`` without running any merges, and one pass
answers how many tokens a text has, how many any truncation of it has, and how much of it fits a
budget.

The vocabulary splits text before merging, and white space followed by other characters starts a
new piece, so a text is the concatenation of independent chunks (white space, then a word). Each
worker keeps the prefix counts of the chunks it has met in a bounded cache.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import ship_package

# The split pattern of byte-level BPE vocabularies: contractions, letters, numbers, other, space.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNKS = regex.compile(r"\s*\S+|\s+")
CACHE_ENTRIES = 1_000_000
CACHED_CHUNK = 64


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class _Totals(dict):
    """Token totals by chunk, worked out when first asked for; emptied when full."""

    def __init__(self, total):
        self.total = total

    def __missing__(self, chunk: str) -> int:
        n = self.total(chunk)
        if len(chunk) <= CACHED_CHUNK:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[chunk] = n
        return n


class PrefixCounter:
    """Token counts of every prefix of a text for one byte-level BPE vocabulary."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        model = spec["model"]
        pre = spec.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
            raise ValueError("only byte-level BPE vocabularies without a prefix space are supported")
        self.vocab = set(model["vocab"])
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {m: i for i, m in enumerate(merges)}
        self.made = {a + b: i for i, (a, b) in reversed(list(enumerate(merges)))}
        self.parts = {a + b: (a, b) for a, b in reversed(merges)}
        self.longest = max(map(len, self.vocab))
        self.letters = byte_alphabet()
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.definition = definition
        self.library = None
        self.apart: dict[tuple[str, str], bool] = {}
        self.totals = _Totals(self._total)
        self.pieces = _Totals(lambda piece: self._piece_total(self._letters(piece)))
        self.words = _Totals(self._word_total)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens seen at one edge of ``token`` while it is merged, with the rank that ends each."""
        seen, ends = [], float("inf")
        while True:
            seen.append((token, ends))
            if token not in self.parts:
                return seen
            ends = self.made[token]
            token = self.parts[token][side]

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether BPE leaves these neighbouring tokens unmerged.

        They merge across their border if some pair visible there has a merge that comes before
        both of its sides are taken by another merge (on a tie the left-hand merge goes first).
        """
        key = (left, right)
        known = self.apart.get(key)
        if known is None:
            rank = self.rank
            known = True
            rights = self._edge(right, 0)
            for a, a_ends in self._edge(left, 1):
                for b, b_ends in rights:
                    r = rank.get((a, b))
                    if r is not None and r < a_ends and r <= b_ends:
                        known = False
                        break
                if not known:
                    break
            if len(self.apart) > CACHE_ENTRIES:
                self.apart.clear()
            self.apart[key] = known
        return known

    def _last(self, letters: str, end: int, last: dict[int, int]) -> int:
        """Where the last token of the first ``end`` letters starts; ``last`` keeps the known ones."""
        vocab = self.vocab
        for start in range(max(0, end - self.longest), end):
            token = letters[start:end]
            if token in vocab:
                if start == 0:
                    break
                before = last.get(start)
                if before is None:
                    before = self._last(letters, start, last) if start < 200 else last[start]
                if self.stays_apart(letters[before:start], token):
                    break
        last[end] = start
        return start

    def piece(self, letters: str) -> list[int]:
        """Token counts of every prefix of one piece, given in the byte alphabet."""
        last: dict[int, int] = {}
        count = [0]
        for end in range(1, len(letters) + 1):
            start = last[end] if end in last else self._last(letters, end, last)
            count.append(count[start] + 1)
        return count

    def _piece_total(self, letters: str) -> int:
        """The count of the whole piece, visiting only the prefixes it depends on."""
        n = len(letters)
        if n > 100:
            return self.piece(letters)[-1]
        last: dict[int, int] = {}
        total = 0
        while n:
            n = last[n] if n in last else self._last(letters, n, last)
            total += 1
        return total

    def _split(self, chunk: str) -> list[str]:
        if chunk.isascii() or max(chunk) < "\U00010000":
            return PIECES.findall(chunk)
        if self.library is None:  # newer letters and digits: the library's own Unicode tables decide
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.definition.decode()).pre_tokenizer
        return [chunk[a:b] for _, (a, b) in self.library.pre_tokenize_str(chunk)]

    def _letters(self, text: str) -> str:
        return "".join(map(self.letters.__getitem__, text.encode("utf-8", "surrogatepass")))

    def _total(self, chunk: str) -> int:
        return sum(map(self.pieces.__getitem__, self._split(chunk)))

    def _word_total(self, word: str) -> int:
        """The total of a space and this word, if the word is a chunk of its own."""
        if not word or word[0].isspace() or word[-1].isspace():
            raise LookupError("more white space stands next to the word")
        return self._total(" " + word)

    def chunk_prefixes(self, chunk: str) -> list[int]:
        """Token counts of the first 1, 2, ... characters of one chunk (white space, then a word)."""
        space = len(chunk) - len(chunk.lstrip())

        def by_character(piece: str) -> list[int]:
            at = self.piece(self._letters(piece))
            ends, total = [], 0
            for ch in piece:
                total += len(ch.encode("utf-8", "surrogatepass"))
                ends.append(at[total])
            return ends

        out = by_character(chunk[:space]) if space else []
        base, done = 0, 0
        for piece in self._split(chunk):
            counts = by_character(piece)
            if piece[0] == "'" and len(piece) == 3:  # cut short it is a quote and a letter, not a contraction
                counts[1] = 2
            skip = max(0, space - done)
            out += [base + c for c in counts[skip:]]
            base, done = base + counts[-1], done + len(piece)
        return out

    def _segments(self, text: str) -> list[str]:
        return self.special.split(text) if self.special and "<" in text else [text]

    def count(self, text: str) -> int:
        """Tokens of the whole text; the strings of special tokens count as one token each."""
        total = 0
        for k, part in enumerate(self._segments(text)):
            if k % 2:
                total += 1
            elif part:
                try:
                    first, *rest = part.split(" ")
                    total += sum(map(self.words.__getitem__, rest)) + (self.totals[first] if first else 0)
                except LookupError:
                    total += sum(map(self.totals.__getitem__, CHUNKS.findall(part)))
        return total

    def prefixes(self, text: str) -> list[int]:
        """Token counts of the first 0, 1, 2, ... characters of the text."""
        out = [0]
        for k, part in enumerate(self._segments(text)):
            base = out[-1]
            if k % 2:  # cut short, a special token's string is ordinary text
                out += [base + self.count(part[:i]) for i in range(1, len(part))] + [base + 1]
            elif part:
                for chunk in CHUNKS.findall(part):
                    base = out[-1]
                    out += [base + c for c in self.chunk_prefixes(chunk)]
        return out

    def fitting(self, text: str, budget: int) -> int:
        """Characters of the longest start of the text that has at most ``budget`` tokens."""
        at, left = 0, budget
        for k, part in enumerate(self._segments(text)):
            for chunk in [part] if k % 2 else CHUNKS.findall(part) if part else []:
                n = 1 if k % 2 else self.totals[chunk]
                if n > left:
                    # A token has at most ``longest`` characters, so no later prefix can fit.
                    counts = self.chunk_prefixes(chunk[:(left + 1) * self.longest]) if left > 0 else []
                    return at + max((i for i, c in enumerate(counts, 1) if c <= left), default=0)
                at += len(chunk)
                left -= n
        return at


_COUNTERS: dict[int, PrefixCounter] = {}


def _counter(definition: bytes) -> PrefixCounter:
    key = hash(definition)
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = PrefixCounter(definition)
    return _COUNTERS[key]


def count_tokens(docs: DataFrame, vocabulary: str, budget: int, text: str = "text") -> Column:
    """A struct column with ``n_tokens`` and ``fits_chars`` for each text of ``docs``.

    ``vocabulary`` is the path of a byte-level BPE definition (tokenizers' JSON), read once by the
    caller and shipped as a broadcast of the file's fixed size. ``fits_chars`` is the length of the
    longest start of the text that has at most ``budget`` tokens. Null texts
    count as empty: no tokens, nothing to cut.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, "rb") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("n_tokens long, fits_chars long")
    def counted(texts: pd.Series) -> pd.DataFrame:
        counter = _counter(definition.value)
        rows = []
        for t in texts:
            t = t or ""
            n = counter.count(t)
            rows.append((n, len(t) if n <= budget else counter.fitting(t, budget)))
        return pd.DataFrame(rows, columns=["n_tokens", "fits_chars"], dtype="int64")

    return counted(docs[text])


def prefix_token_counts(docs: DataFrame, vocabulary: str, text: str = "text") -> Column:
    """An array column: element ``i`` (from 0) is the token count of the first ``i`` characters.

    With it stored, the tokens of any truncation are ``element_at(col, n + 1)``. Null gives ``[0]``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, "rb") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("array<int>")
    def prefixes(texts: pd.Series) -> pd.Series:
        counter = _counter(definition.value)
        return pd.Series([counter.prefixes(t or "") for t in texts])

    return prefixes(docs[text])
