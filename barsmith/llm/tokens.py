"""Exact token counts of every prefix of a text.

The table of a text answers how many tokens its first ``n`` characters take, and where to cut it
for a token budget, without encoding anything again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm.words import blocks

BLOCK_BYTES = 2 << 20
KNOWN_PIECES = 400_000  # pieces whose tables a task keeps; then it starts afresh
# The split pattern of byte-level BPE vocabularies of this family.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# These pieces are only split off whole; a shorter prefix of them is a quote and a letter.
CONTRACTIONS = {b"'re", b"'ve", b"'ll"}


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PrefixCounter:
    """Counts the tokens of all prefixes of texts for one byte-level BPE vocabulary file.

    A text is split into pieces that are encoded apart. Within a piece, the encoding of a prefix is
    that of a shorter prefix plus one token, namely the token which the vocabulary keeps apart from
    the token before it. So one pass over the piece gives the count at every byte.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        self.letters = byte_letters()
        back = {c: b for b, c in self.letters.items()}
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.vocabulary = {bytes(back[c] for c in t) for t in tokenizer.get_vocab() if all(c in back for c in t)}
        self.longest = max(map(len, self.vocabulary))
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.runs: dict[str, int] = {}
        self.split = regex.compile(PIECES).findall
        self.forget()

    def encode(self, piece: bytes) -> int:
        return len(self.model.tokenize("".join(map(self.letters.__getitem__, piece))))

    def stays_apart(self, left: bytes, right: bytes) -> bool:
        """Whether ``left`` followed by ``right`` encodes to just these two tokens."""
        if (known := self.apart.get((left, right))) is None:
            tokens = self.model.tokenize("".join(map(self.letters.__getitem__, left + right)))
            known = self.apart[left, right] = len(tokens) == 2 and len(tokens[0].value) == len(left)
        return known

    def piece_tables(self, pieces: list[bytes]) -> list[list[int]]:
        """Token counts at the end of every character of each piece."""
        vocabulary, apart, longest = self.vocabulary, self.apart, self.longest
        tables: list[list[int]] = [[]] * len(pieces)
        counts, lasts, before = [0], [b""], b""
        for at in sorted(range(len(pieces)), key=pieces.__getitem__):
            piece, same = pieces[at], 0  # neighbours share their first letters, whose counts are kept
            for x, y in zip(before, piece, strict=False):
                if x != y:
                    break
                same += 1
            del counts[same + 1 :], lasts[same + 1 :]
            for end in range(same + 1, len(piece) + 1):
                # Only one last token is possible. Most often it is the one before, grown by a byte.
                start = end - 1 - len(lasts[-1])
                token = piece[start:end]
                if token not in vocabulary or start and not self.stays_apart(lasts[start], token):
                    for start in range(max(0, end - longest), end):
                        token = piece[start:end]
                        if token in vocabulary:
                            if not start:
                                break
                            if (kept := apart.get((lasts[start], token))) is None:
                                kept = self.stays_apart(lasts[start], token)
                            if kept:
                                break
                counts.append(counts[start] + 1)
                lasts.append(token)
            before = piece
            if piece in CONTRACTIONS:
                tables[at] = [1, 2, counts[-1]]
            elif piece.isascii():
                tables[at] = counts[1:]
            else:
                tables[at] = [c for c, b in zip(counts[1:], piece[1:] + b" ", strict=True) if b & 0xC0 != 0x80]
        return tables

    def learn(self) -> None:
        """Add the tables of pieces that the index has gained."""
        pieces = list(islice(self.index, len(self.starts), None))
        tables = self.piece_tables([p.encode() for p in pieces])
        sizes = np.fromiter(map(len, tables), np.int64, len(tables))
        flat = np.fromiter(chain.from_iterable(tables), np.int32, int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        self.starts = np.concatenate((self.starts, starts + len(self.flat)))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.totals = np.concatenate((self.totals, flat[starts + sizes - 1] if len(flat) else flat))
        self.flat = np.concatenate((self.flat, flat))
        # White space alone, and white space first.
        self.blank = np.concatenate((self.blank, np.fromiter(map(str.isspace, pieces), bool, len(pieces))))
        self.leads = np.concatenate((self.leads, np.fromiter((p[0].isspace() for p in pieces), bool, len(pieces))))

    def forget(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.flat = self.totals = np.zeros(0, np.int32)
        self.blank = self.leads = np.zeros(0, bool)

    def plain_counts(self, texts: list[str]) -> np.ndarray:
        """Counts at the end of every character of ``texts``, one text after the other."""
        if len(self.index) > KNOWN_PIECES:
            self.forget()
        found = [np.fromiter(map(self.index.__getitem__, self.split(t)), np.int64) for t in texts]
        used = np.concatenate([np.zeros(0, np.int64), *found])
        if not len(used):
            return np.zeros(0, np.int32)
        self.learn()
        text = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        sizes, totals = self.sizes[used], self.totals[used]
        running = np.cumsum(totals) - totals
        opens = np.concatenate(([True], text[1:] != text[:-1]))
        running -= np.maximum.accumulate(np.where(opens, running, 0))
        ends = np.cumsum(sizes)
        out = self.flat[np.arange(ends[-1]) + np.repeat(self.starts[used] - (ends - sizes), sizes)]
        out += np.repeat(running.astype(np.int32), sizes)

        # White space before a word leaves its last character to the word; a prefix that ends
        # with that character has the whole run as one piece.
        first = np.cumsum([0, *map(len, texts)])
        for i in np.flatnonzero(self.blank[used[:-1]] & self.leads[used[1:]] & (text[1:] == text[:-1])):
            end = int(ends[i] - first[text[i]])
            run = texts[text[i]][end - int(sizes[i]) : end + 1]
            if run not in self.runs:
                self.runs[run] = self.encode(run.encode())
            out[ends[i]] = running[i] + self.runs[run]
        return out

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts at the end of every character of every text, and each text's length.

        A special token's string counts as that one token once it is complete.
        """
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        marked = [i for i, t in enumerate(texts) if self.special.search(t)]
        if not marked:
            return self.plain_counts(texts), lengths
        parts, done = [], 0
        for i in marked:
            parts += [self.plain_counts(texts[done:i]), self._marked_counts(texts[i])]
            done = i + 1
        return np.concatenate([*parts, self.plain_counts(texts[done:])]), lengths

    def _marked_counts(self, text: str) -> np.ndarray:
        out, start, base = [], 0, 0
        for mark in self.special.finditer(text):
            open_mark = self.plain_counts([text[start : mark.end() - 1]]) + base
            base += int(self.plain_counts([text[start : mark.start()]])[-1]) if mark.start() > start else 0
            base += 1
            out += [open_mark, np.array([base], np.int32)]
            start = mark.end()
        return np.concatenate([*out, self.plain_counts([text[start:]]) + base]).astype(np.int32)


def prefix_token_counts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_bytes`` and ``prefix_tokens``.

    ``prefix_tokens[n-1]`` is the number of tokens of the text's first ``n`` characters; a null or
    empty text has an empty array. Repeated rows stay, other columns are left out. The vocabulary
    file must lie at the same path on every machine. Rows never leave their partition.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(tokenizer_file)
        for batch in batches:
            column = batch.column(1).fill_null("")
            for block in blocks(column, BLOCK_BYTES):
                values, lengths = counter.counts(column[block.rows].to_pylist())
                offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                tables = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))
                sizes = pa.array(np.diff(block.bounds), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.rows], sizes, tables], names=names)

    names = [key, "n_bytes", "prefix_tokens"]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_bytes long, prefix_tokens array<int>"
    return docs.select(key, text).mapInArrow(count_batches, schema)


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Tokens of the first ``n_chars`` characters (of the whole text if it is shorter)."""
    last = F.least(n_chars, F.size(prefix_tokens)).cast("int")
    return F.when(last <= 0, F.lit(0)).otherwise(F.try_element_at(prefix_tokens, last))


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix that takes at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda c, i: F.when(c <= budget, i + 1).otherwise(F.lit(0)))
    return F.coalesce(F.array_max(fits), F.lit(0))
