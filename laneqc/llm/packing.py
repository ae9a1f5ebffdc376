"""Packing tokenized documents into sequences of fixed length.

Lengths of documents repeat so often that a corpus is packed as a histogram.
Patterns of two or three lengths that fill a sequence exactly are enumerated,
non-negative least squares fits how often each one is used, and the rounded
counts are taken from the histogram.  What is left is packed best fit first,
again for all documents of equal lengths at once.  The work on the driver
depends on the sequence length only; Spark numbers the pieces of each length
and looks their places up in the plan.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneqc.llm.rows import add_columns
from laneqc.llm.words import BYTE_VALUES, span_hashes, text_slices
from laneqc.session import shared_dir

#: How the vocabulary parts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A token of its own wherever it stands in a text; it follows the merged ones in the vocabulary.
SPECIAL = "<|endoftext|>"
END = 0
SLICE = 2 << 20
SALTS = 256


@lru_cache(maxsize=1)
def encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file (lines of a token in base 64 and its id), and the bytes of each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = max(ranks.values()) + 1
    sizes = np.zeros(special + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    sizes[special] = len(SPECIAL)
    name = os.path.basename(path)
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: special}), sizes


def _parts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a text may be cut without changing its tokens: before a space that a visible character follows.

    Some lead bytes can begin a Unicode space; there is no cut before those.
    """
    visible = np.zeros(256, bool)
    visible[0x21:] = True
    visible[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == 0x20) & visible[data[1:]] if len(data) > 1 else False
    cut[offsets] = True
    return np.flatnonzero(cut)


def tokenize(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of consecutive texts, each followed by ``END``, and where each text begins among them.

    Every distinct part of the texts is encoded once.
    """
    cuts = _parts(data, offsets)
    first, last = cuts[:-1], cuts[1:]
    _, example, part = np.unique(span_hashes(BYTE_VALUES[data], first, last), return_index=True, return_inverse=True)
    tokenizer, sizes = encoding(path)
    # Parts that begin at a cut can follow each other in one text; those that begin a document cannot.
    alone = np.isin(first[example], offsets)
    order = np.argsort(alone, kind="stable")
    rest = int(len(order) - alone.sum())
    raw = [data[a:b].tobytes() for a, b in zip(first[example[order]].tolist(), last[example[order]].tolist(), strict=True)]
    flat = np.array(tokenizer.encode(b"".join(raw[:rest]).decode(), allowed_special="all"), np.uint32)
    ends = np.append(0, np.cumsum([len(x) for x in raw[:rest]], dtype=np.int64))
    size = np.diff(np.searchsorted(np.append(0, np.cumsum(sizes[flat])), ends))
    single = [tokenizer.encode(x.decode(), allowed_special="all") for x in raw[rest:]]
    flat = np.concatenate([flat, *(np.array(x, np.uint32) for x in single)])
    size = np.append(size, [len(x) for x in single]).astype(np.int64)
    begin = np.empty(len(order), np.int64)
    begin[order] = np.append(0, np.cumsum(size))[:-1]
    size[order] = size.copy()
    n = size[part]
    ends = np.append(0, np.cumsum(n))
    text = np.searchsorted(offsets, first, "right") - 1
    place = np.arange(ends[-1]) + np.repeat(text, n)
    bounds = ends[np.searchsorted(first, offsets)] + np.arange(len(offsets))
    ids = np.full(bounds[-1], END, np.uint32)
    ids[place] = flat[np.arange(ends[-1]) - np.repeat(ends[:-1] - begin[part], n)]
    return ids, bounds


def token_pieces(df: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048) -> DataFrame:
    """The tokens of every document in pieces of at most ``length``.

    Returns ``id_col``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers).  A document ends with token 0, so a
    null or empty text is one piece of length 1.  Only longer documents are
    cut, into full pieces after a first one that takes the remainder.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), SLICE):
                ids, bounds = tokenize(data, offsets, vocabulary)
                total = np.diff(bounds)
                n = -(-total // length)
                piece = np.arange(n.sum()) - np.repeat(np.append(0, np.cumsum(n))[:-1], n)
                lead = np.repeat((total - 1) % length + 1, n)
                start = np.where(piece > 0, lead + (piece - 1) * length, 0)
                size = np.where(piece > 0, length, lead)
                at = 4 * np.append(np.repeat(bounds[:-1], n) + start, bounds[-1])
                text = pa.array(np.repeat(np.arange(row, row + len(total)), n))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(text), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(piece), [None, pa.py_buffer(at), pa.py_buffer(ids)]).cast(pa.binary()),
                ], schema.names)

    schema = T.StructType([df.schema[id_col]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return df.select(id_col, text_col).mapInArrow(cut, schema)


def _fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares by multiplicative steps: how often to use each pattern."""
    size = len(counts)
    use = np.full(len(patterns), counts.sum() / max(patterns.size, 1))
    wanted = counts[patterns].sum(axis=1).astype(float)
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(use, patterns.shape[1]), size)
        made[0] = 0
        use *= wanted / np.maximum(made[patterns].sum(axis=1), 1e-9)
    return use


def plan(counts: np.ndarray, popular: int = 24) -> dict[str, np.ndarray]:
    """Places for ``counts[n]`` pieces of each length n; the longest length is that of a sequence.

    A row of the plan says that pieces of ``length`` from number ``rank`` on go
    to consecutive sequences from ``sequence`` on, at ``offset``.
    """
    full, left = len(counts) - 1, counts.astype(np.int64).copy()
    rows: list[tuple[int, int, int, int]] = []
    used, sequences = np.zeros(full + 1, np.int64), 0

    def take(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for n in lengths:
            rows.append((n, int(used[n]), sequences, offset))
            used[n] += times
            left[n] -= times
            offset += n
        sequences += times

    if left[full]:
        take([full], int(left[full]))
    # Patterns of two lengths, and of three with one of the most frequent ones; length 0 fills the gap.
    common = np.append(0, np.argsort(-left[1:full], kind="stable")[:popular] + 1)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(1, full), common, indexing="ij"))
    patterns = np.stack([a, b, full - a - b], axis=1)
    patterns = np.unique(np.sort(patterns[patterns[:, 2] > 0], axis=1), axis=0)
    held = np.where(np.arange(full + 1) == 0, 1, left)
    patterns = patterns[(held[patterns] > 0).all(axis=1)]
    if len(patterns):
        left[0] = 0
        use = _fit(patterns, left)
        for i in np.argsort(-use, kind="stable"):
            if use[i] < 1:
                break
            lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            if n := int(min(int(use[i]), *(left[lengths] // times))):
                take(patterns[i][patterns[i] > 0][::-1].tolist(), n)
    # Best fit: the longest piece left, then the longest that still fits, repeated while all last.
    while len(open_ := np.flatnonzero(left > 0)):
        lengths, room, free = [], full, left.copy()
        while len(open_):
            n = int(open_[-1])
            times = min(int(free[n]), room // n)
            lengths += [n] * times
            free[n] -= times
            room -= n * times
            open_ = open_[(open_ <= room) & (free[open_] > 0)]
        each, times = np.unique(lengths, return_counts=True)
        take(lengths, int((left[each] // times).min()))
    out = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), out.T.copy(), strict=True))


def place(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in as few sequences of ``length`` as the plan finds.

    ``pieces`` has a column ``length`` from 1 to ``length``.  Offsets of a
    sequence begin at 0 and leave no gap.  Equal rows are interchangeable.
    """
    shared_dir(pieces.sparkSession)
    order = [c for c, kind in pieces.dtypes if not kind.startswith("map")]
    salted = pieces.withColumn("salt", F.expr(f"pmod(xxhash64({', '.join(f'`{c}`' for c in order)}), {SALTS})"))
    # Which piece has which number must not change when a lost task runs again.
    salted = salted.checkpoint()
    groups = salted.groupBy("length", "salt").count()
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "salt", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    table = groups.toArrow()  # at most SALTS rows for each length
    n, salt = table.column("length").to_numpy(), table.column("salt").to_numpy()
    counts = np.bincount(n, table.column("count").to_numpy(), length + 1).astype(np.int64)
    first = np.zeros((length + 1, SALTS), np.int64)
    first[n, salt] = table.column("before").to_numpy()
    sent = pieces.sparkSession.sparkContext.broadcast((first, plan(counts)))

    def look_up(n: pa.Array, salt: pa.Array, rank: pa.Array) -> list[pa.Array]:
        first, found = sent.value
        n = n.to_numpy()
        rank = first[n, salt.to_numpy()] + rank.to_numpy() - 1
        row = np.searchsorted(found["length"] << 44 | found["rank"], n << 44 | rank, "right") - 1
        return [pa.array(found["sequence"][row] + rank - found["rank"][row]), pa.array(found["offset"][row])]

    numbered = salted.withColumn("rank", F.row_number().over(Window.partitionBy("length", "salt").orderBy(*order)).cast("long"))
    added = T.StructType().add("sequence_id", "long").add("offset", "long")
    return add_columns(numbered, ["length", "salt", "rank"], look_up, added, drop=("salt", "rank"))


def pack(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pieces of ``documents(doc_id, text)`` with their place, and a CRC-32 in place of their tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(documents, vocabulary).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place(pieces)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of each document of the corpus: its tokens' checksum and its place among the sequences."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"))
