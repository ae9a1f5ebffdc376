"""Columns computed from Arrow batches, added to a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_columns(
    df: DataFrame, inputs: list[str], compute: Callable[..., list[pa.Array]], added: T.StructType, drop: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` with the columns ``added``, which ``compute`` makes from the Arrow arrays of ``inputs``.

    Columns of ``df`` with an added name (in any case of letters) are replaced;
    those in ``drop`` are left out.
    """
    gone = {name.lower() for name in (*added.names, *drop)}
    kept = [c for c in df.columns if c.lower() not in gone]
    schema = T.StructType([df.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = compute(*(batch.column(c) for c in inputs))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], schema.names)

    return df.mapInArrow(run, schema)


def with_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``own``, the rows of ``df`` as structs, and ``text``: columns that are added cannot clash with those of ``df``."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("own"), F.col(f"`{text_col}`").alias("text"))
