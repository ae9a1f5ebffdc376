"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a text; going through
them by their ends, dynamic programming carries the best score of each prefix
and the number of pieces that reach it.  Ties go to the longer last piece, and
a character without a piece of its own costs ``UNKNOWN`` more than the rarest
piece and counts as its bytes, as in unigram tokenizers with byte fallback.

No piece holds a space after another character, so a text falls apart before
every such space and each distinct part is counted once per slice of input.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from laneqc.llm.rows import add_columns
from laneqc.llm.words import BYTE_VALUES, span_hashes, text_slices

SPACE = "▁"
UNKNOWN = 10.0
SLICE = 4 << 20


def vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model with their scores, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [
        (model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]


class Counter:
    """Counts the pieces of the best segmentation under a vocabulary."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece.lstrip(SPACE).find(SPACE) >= 0:
                raise ValueError(f"piece {piece!r} spans two words")
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN

    def count(self, text: str) -> int:
        """The number of pieces of ``text``, in which spaces are written as ``SPACE``."""
        best, pieces = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        done = 0  # prefixes up to here are final

        def finish(end: int, single: bool) -> None:
            score = best[end - 1] + self.unknown
            if not single and score > best[end]:
                best[end], pieces[end] = score, pieces[end - 1] + len(text[end - 1].encode())

        single = False
        for last, (size, score) in self.automaton.iter(text):
            while done < last:
                done += 1
                finish(done, single)
                single = False
            start = last + 1 - size
            if best[start] + score > best[last + 1]:
                best[last + 1], pieces[last + 1] = best[start] + score, pieces[start] + 1
            single |= size == 1
        while done < len(text):
            done += 1
            finish(done, single)
            single = False
        return pieces[-1]


@lru_cache(maxsize=1)
def counter(path: str) -> Counter:
    return Counter(vocabulary(path))


def count_tokens(df: DataFrame, model: str, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``df`` with ``n_tokens``, the number of tokens of each text under the SentencePiece vocabulary ``model``.

    A text is read with a space before it; a null or empty one has no tokens.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        out = [np.zeros(0, np.int64)]
        for _, data, offsets in text_slices(texts, SLICE):
            cut = np.zeros(len(data) + 1, bool)
            cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
            cut[offsets] = True
            cuts = np.flatnonzero(cut)
            first, last = cuts[:-1], cuts[1:]
            begins = np.isin(first, offsets)
            keys = span_hashes(BYTE_VALUES[data], first, last) + begins.astype(np.uint64)
            _, example, part = np.unique(keys, return_index=True, return_inverse=True)
            raw, count = data.tobytes(), counter(model).count
            found = np.array([
                count((" " * new + raw[a:b].decode()).replace(" ", SPACE))
                for a, b, new in zip(first[example].tolist(), last[example].tolist(), begins[example].tolist(), strict=True)
            ], np.int64)
            total = np.append(0, np.cumsum(found[part])) if len(part) else np.zeros(1, np.int64)
            out.append(np.diff(total[np.searchsorted(first, offsets)]))
        return [pa.array(np.concatenate(out))]

    return add_columns(df, [text_col], compute, T.StructType().add("n_tokens", "long"), drop=() if keep_text else (text_col,))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: its number of tokens."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), keep_text=False)
