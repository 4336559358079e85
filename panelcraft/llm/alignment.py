"""Alignment of two tokenizers' output over the same texts, byte by byte.

``A`` is a byte-level BPE tokenizer in the JSON format of the tokenizers library, which reads a space and
the text; ``B`` is a SentencePiece model that adds this space itself.  Both then cover the same bytes, so a
sparse matrix says which token covers which byte.  The product of A's matrix with B's transposed has an
entry for every pair of tokens that overlap.  Pairs that also end together are links.  Where they end, the
text is cut into groups, and the product of the two matrices of tokens and groups has an entry for every
pair within a group.

Null and empty texts have no tokens, nor have texts that one of the tokenizers does not give back byte
for byte, because it normalises them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_CHARS = 1 << 19
#: Entries of a product that are worked on at once.
SLICE = 1 << 20
#: How byte-level BPE tokenizers cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The quick encoder gives up on runs of white space somewhat longer than this.
MOST_SPACE = 100_000
PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())]))
ALIGNMENT = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()), ("links", PAIRS), ("shared", PAIRS)])
ALIGNMENT_SCHEMA = "struct<n_a:long,n_b:long,n_groups:long,groups:string,links:array<struct<a:int,b:int,n:int>>,shared:array<struct<a:int,b:int,n:int>>>"


class Incidence(NamedTuple):
    """A sparse matrix of ones in CSR form: row i has them in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int


def transposed(m: Incidence) -> Incidence:
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    starts = np.append(0, np.cumsum(np.bincount(m.columns, minlength=m.width)))
    return Incidence(starts, rows[np.argsort(m.columns, kind="stable")], len(m.starts) - 1)


def product(a: Incidence, b: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of ``a`` times ``b``, in order.

    Gustavson's method: a row of the product is the sum of the rows of ``b`` that the row of ``a`` names.
    """
    spans = np.diff(b.starts)
    work = np.append(0, np.cumsum(spans[a.columns]))[a.starts]
    found, low, rows = [], 0, len(a.starts) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(work, work[low] + SLICE, side="right")) - 1)
        named = a.columns[a.starts[low] : a.starts[high]]
        length = spans[named]
        row = np.repeat(np.repeat(np.arange(low, high), np.diff(a.starts[low : high + 1])), length)
        within = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        place = row * b.width + b.columns[np.repeat(b.starts[named], length) + within]
        if (place[1:] < place[:-1]).any():
            place.sort()
        first = np.flatnonzero(np.diff(place, prepend=-1))
        found.append((place[first] // b.width, place[first] % b.width, np.diff(first, append=len(place))))
        low = high
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, and how many, given the byte at which each token ends."""
    size = int(a_ends[-1]) if len(a_ends) else 0
    every = np.arange(size)
    a, b = (Incidence(np.append(0, ends), every, size) for ends in (a_ends, b_ends))
    return product(a, transposed(b))


def within_groups(a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens in one group, given each token's group."""
    width = int(a_group[-1]) + 1 if len(a_group) else 0
    a, b = (Incidence(np.arange(len(group) + 1), group, width) for group in (a_group, b_group))
    return product(a, transposed(b))


class Tokenizers:
    """Both tokenizers, the bytes of each token and its id as text with each separator."""

    def __init__(self, a_file: str, b_file: bytes):
        # Spark runs one task for each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(a_file), SentencePieceProcessor(model_proto=b_file)
        self.a.encode_special_tokens = True
        # Byte-level BPE writes printable bytes as themselves and the others as the characters from 256 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = [byte for byte in range(256) if byte not in printable]
        alphabet = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
        entries = json.loads(a_file)["model"]["vocab"]
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, number in entries.items():
            self.a_bytes[number] = bytes(alphabet[c] for c in entry) if set(entry) <= alphabet.keys() else entry.encode()
        self.quick = self._quick_encoder(json.loads(a_file))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(b) for b in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.written = [f"{i}{end}" for end in (",", "|", ";", "") for i in range(max(len(self.a_bytes), len(self.b_bytes)))]

    def _quick_encoder(self, a: dict):
        """tiktoken over the same vocabulary, if the file cuts and merges as it does; it gives the same ids."""
        import tiktoken

        plain = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in a["model"]["merges"]]
        special = {token["id"] for token in a["added_tokens"]}
        ranks = {token: i for i, token in enumerate(self.a_bytes) if i not in special}
        in_order = [a["model"]["vocab"][token] for token in merged] == list(range(256, 256 + len(merged)))
        if a["normalizer"] or a["pre_tokenizer"] != plain or not in_order or len(ranks) != 256 + len(merged):
            return None
        return tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _encode_a(self, text: str) -> list[int]:
        if self.quick is None or len(text) > MOST_SPACE and re.search(rf"\s{{{MOST_SPACE}}}", text):
            return self.a.encode(" " + text, add_special_tokens=False).ids
        return self.quick.encode_ordinary(" " + text)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a = [self._encode_a(text) for text in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or b"".join([self.a_bytes[t] for t in a[i]]) != whole or b"".join([self.b_bytes[t] for t in b[i]]) != whole:
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str], shared: bool) -> pa.StructArray:
        """The alignment of each text; all of them are laid end to end and multiplied at once."""
        per_text = self.encode(texts)
        (a, a_at), (b, b_at) = (_laid_out(ids) for ids in per_text)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        i, j, _ = overlaps(a_ends, b_ends)
        together = a_ends[i] == b_ends[j]
        i, j = i[together], j[together]
        cuts = np.unique(a_ends[i])
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        text_of = np.repeat(np.arange(len(texts)), np.diff(a_at))
        groups_at = np.searchsorted(cuts, np.append(0, a_ends)[a_at], side="right")
        columns = [np.diff(a_at), np.diff(b_at), np.diff(groups_at), self._groups(a, b, a_group, b_group, a_at, b_at)]
        columns.append(_id_pairs(text_of[i], a[i], b[j], len(texts)))
        if shared:
            i, j, _ = within_groups(a_group, b_group)
            columns.append(_id_pairs(text_of[i], a[i], b[j], len(texts)))
        else:
            columns.append(pa.nulls(len(texts), PAIRS))
        return pa.StructArray.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, ALIGNMENT, strict=True)], fields=list(ALIGNMENT))

    def _groups(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, a_at: np.ndarray, b_at: np.ndarray) -> list[str]:
        """Each text's groups: A's ids, a bar, B's ids; commas between ids and semicolons between groups."""
        step = len(self.written) // 4
        last_a = np.diff(a_group, append=-1) != 0
        last_b = (np.diff(b_group, append=-1) != 0) * 2
        last_b[b_at[1:][np.diff(b_at) > 0] - 1] = 3
        # A token of A comes after B's tokens of earlier groups, one of B after A's up to its own group.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + last_a * step
        order[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = b + last_b * step
        return ["".join([self.written[t] for t in order[low:high].tolist()]) for low, high in zip((a_at + b_at)[:-1], (a_at + b_at)[1:], strict=True)]


def _laid_out(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and where each text's begin."""
    at = np.append(0, np.cumsum([len(one) for one in ids]))
    return np.fromiter((t for one in ids for t in one), np.int64, at[-1]), at


def _id_pairs(text: np.ndarray, a: np.ndarray, b: np.ndarray, texts: int) -> pa.Array:
    """The distinct pairs of ids of each text and how often it has them."""
    place, n = np.unique(text << 40 | a << 20 | b, return_counts=True)
    at = np.searchsorted(place >> 40, np.arange(texts + 1)).astype(np.int32)
    parts = [(place >> 20 & 0xFFFFF).astype(np.int32), (place & 0xFFFFF).astype(np.int32), n.astype(np.int32)]
    return pa.ListArray.from_arrays(at, pa.StructArray.from_arrays([pa.array(p) for p in parts], fields=list(PAIRS.value_type)))


@lru_cache(maxsize=2)
def _tokenizers(a_file: str, b_file: bytes) -> Tokenizers:
    return Tokenizers(a_file, b_file)


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    low = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_CHARS:
            yield low, i
            low, size = i, 0
        size += len(text)
    if low < len(texts):
        yield low, len(texts)


def _aligner(a_file: str, b_file: bytes, text: str, others: list[str], shared: bool) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(a_file, b_file)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for low, high in _blocks(texts):
                kept = [batch.column(name).slice(low, high - low) for name in others]
                yield pa.RecordBatch.from_arrays([*kept, tokenizers.align(texts[low:high], shared)], names=[*others, "alignment"])

    return align


def align(docs: DataFrame, a_path: str, b_path: str, text: str = "text", shared: bool = False) -> DataFrame:
    """``docs`` with a column ``alignment``, which replaces any other of that name.

    ``a_path`` and ``b_path`` name the tokenizers' files, which only the driver reads.  The alignment has
    n_a and n_b (tokens), n_groups, ``groups`` (such as ``11,12|7;13|8,9``: A's ids, then B's), ``links``
    (each pair of ids whose tokens end together, and how often) and, if ``shared`` is set, the same for
    all pairs within a group; a group of p and q tokens has p times q of those.
    """
    with open(a_path, encoding="utf-8") as file:
        a_file = file.read()
    with open(b_path, "rb") as file:
        b_file = file.read()
    others = [field for field in docs.schema if field.name != "alignment"]
    schema = T.StructType([*others, T.StructField("alignment", T._parse_datatype_string(ALIGNMENT_SCHEMA))])
    return docs.mapInArrow(_aligner(a_file, b_file, text, [field.name for field in others], shared), schema)


def link_counts(aligned: DataFrame, links: str | Column = "alignment.links") -> DataFrame:
    """How often each pair of ids is linked in all texts: a, b, n.

    Of two tokens that end together, one ends with all bytes of the other.  So there are never more pairs than
    both vocabularies have bytes, however large the corpus is.
    """
    return aligned.select(F.inline(links)).groupBy("a", "b").agg(F.sum("n").alias("n"))


def support(counts: DataFrame, links: str | Column = "alignment.links") -> Column:
    """For each text, ``n_best``: its links that are the most frequent ones of their B id (ties included),
    and ``count_sum``: the sum of the counts of all its links.

    ``counts`` comes from ``link_counts`` over a corpus that holds the texts.
    """
    table = counts.orderBy("a", "b").toPandas()
    pairs, count, b = table["a"].to_numpy(np.int64) << 20 | table["b"].to_numpy(np.int64), table["n"].to_numpy(np.int64), table["b"].to_numpy(np.int64)
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, count)
    best = count == highest[b]

    def look_up(column: pa.Array) -> pa.Array:
        linked = column.flatten()
        a_id, b_id, n = (linked.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
        at = np.searchsorted(pairs, a_id << 20 | b_id)
        lengths = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        sums = [np.diff(np.append(0, np.cumsum(values))[lengths]) for values in (n * best[at], n * count[at])]
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], names=["n_best", "count_sum"])

    return F.arrow_udf(look_up, "n_best long, count_sum long")(links)
