"""Sample sheet parsing.

A sample sheet is an INI-like text file: ``[Header]``, ``[Reads]``, settings
sections and a data section holding CSV rows.  Each sheet arrives as one row
(``sheet_path``, ``content``), so the whole file already sits in one task:
the parser splits it with array functions inside that row instead of
exploding lines and re-assembling them with a window, which would shuffle
every line of every sheet.  Only the final data rows are exploded.

Two readings exist:

* ``parse_sheets_v2`` (both software generations): lines are stripped, blank
  lines skipped, any line starting with '[' ends a data section and
  ``[Data]``, ``[data]`` or ``[BCLConvert_Data]`` opens one; the first line
  of each opened section is its header.
* ``parse_sheets_v1`` (legacy): everything after the first line starting
  with ``[Data]`` to the end of the file, blank lines and later sections
  included; the first such line is the header.

Both fail the job when a row has more fields than its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneqc.functions.arrays import let
from laneqc.schemas import REQUIRED_SHEET_COLUMNS, SHEET_COLUMNS

# White space stripped from both ends of a line.
_WS = r"concat(' \t\r\n', chr(11), chr(12))"

_DATA_OPENERS = ("[Data]", "[data]", "[BCLConvert_Data]")


def _stripped_lines(content: str = "content") -> str:
    return f"transform(split({content}, '\\n', -1), l -> trim(BOTH {_WS} FROM l))"


def _section_rows_v2(df: DataFrame) -> DataFrame:
    """One row per sheet with ``first_header`` and its data rows as an array of (fields, header).

    All intermediate arrays are bound once per sheet with lambda variables,
    so the optimizer has no chain of projections to inline into each other.
    """
    opener = " OR ".join(f"startswith(L[m], '{o}')" for o in _DATA_OPENERS)
    result = (
        "named_struct("
        "'first_header', try_element_at(transform(filter(I, r -> r.h), r -> split(L[r.p], ',', -1)), 1), "
        "'has_section', size(O) > 0, "
        "'data_rows', " + let(
            "map_from_entries(transform(filter(I, r -> r.h), r -> struct(r.s, split(L[r.p], ',', -1))))",
            "H",
            "transform(filter(I, r -> NOT r.h), "
            "r -> named_struct('fields', split(L[r.p], ',', -1), 'header', H[r.s], 'line', r.p))",
        ) + ")"
    )
    info = (
        "transform(C, (p, k) -> named_struct('p', p, 's', S[k], "
        "'h', k = 0 OR S[greatest(k - 1, 0)] <> S[k]))"
    )
    secs = "transform(C, p -> array_max(filter(M, m -> m <= p)))"
    cand = (
        "filter(sequence(0, size(L) - 1), p -> L[p] <> '' AND NOT startswith(L[p], '[') "
        "AND array_contains(O, array_max(filter(M, m -> m <= p))))"
    )
    expr = let(
        _stripped_lines(),
        "L",
        let(
            "filter(sequence(0, size(L) - 1), i -> startswith(L[i], '['))",
            "M",
            let(
                f"filter(M, m -> {opener})",
                "O",
                let(cand, "C", let(secs, "S", let(info, "I", result))),
            ),
        ),
    )
    parsed = df.withColumn("parsed", F.expr(expr))
    return parsed.select(
        *[c for c in df.columns if c != "content"],
        F.col("parsed.first_header").alias("first_header"),
        F.col("parsed.has_section").alias("has_section"),
        F.col("parsed.data_rows").alias("data_rows"),
    )


def _section_rows_v1(df: DataFrame) -> DataFrame:
    """One row per sheet with the legacy data rows as an array of (fields, header)."""
    part = (
        f"transform(slice(R, cast(T AS int) + 1, greatest(size(R) - cast(T AS int), 0)), "
        f"l -> trim(BOTH {_WS} FROM l))"
    )
    result = (
        "named_struct('first_header', if(size(P) = 0, NULL, split(P[0], ',', -1)), "
        "'data_rows', transform(slice(P, 2, greatest(size(P) - 1, 0)), "
        "l -> named_struct('fields', split(l, ',', -1), 'header', split(P[0], ',', -1))))"
    )
    expr = let(
        "split(content, '\\n', -1)",
        "R",
        let(
            "array_position(transform(R, l -> startswith(l, '[Data]')), true)",
            "T",
            let(f"if(T = 0, cast(array() AS array<string>), {part})", "P", result),
        ),
    )
    parsed = df.withColumn("parsed", F.expr(expr))
    return parsed.select(
        *[c for c in df.columns if c != "content"],
        F.col("parsed.first_header").alias("first_header"),
        F.col("parsed.data_rows").alias("data_rows"),
    )


def _explode_rows(staged: DataFrame, keep: list[str], places: bool = False) -> DataFrame:
    # The outer form keeps Catalyst from adding a size filter that would parse each sheet twice.
    rows = staged.select(*keep, F.posexplode_outer("data_rows").alias("k", "r")).filter(F.col("r").isNotNull())
    rows = rows.filter(
        F.expr(
            "if(size(r.fields) > size(r.header), "
            "raise_error(concat('sample sheet row has more fields than its header: ', sheet_path)), true)"
        )
    )
    cols = [F.col(c) for c in keep] + [(F.col("k") + 1).cast("int").alias("row_no")]
    for name in SHEET_COLUMNS:
        pos = f"cast(array_position(r.header, '{name}') AS int)"
        cols.append(F.expr(f"if({pos} > 0, try_element_at(r.fields, {pos}), NULL)").alias(name))
    cols.append(F.expr("array_contains(r.header, 'Lane')").alias("has_lane"))
    cols.append(F.expr("array_contains(r.header, 'index2')").alias("has_index2"))
    if places:
        cols.append(F.col("r.line").alias("line"))
        cols += [F.expr(f"cast(array_position(r.header, '{name}') AS int)").alias(f"{name}_at") for name in ("index", "index2")]
    return rows.select(*cols)


def parse_sheets_v2(
    sheets: DataFrame, keep: tuple[str, ...] = ("sheet_path", "run_folder"), places: bool = False
) -> DataFrame:
    """Data rows of every sheet by the section rules of both software generations.

    Returns ``keep`` columns, ``row_no`` (1-based over the sheet's rows), the
    14 known sheet columns as strings (null when the header lacks the column
    or the row is short) and ``has_lane`` / ``has_index2`` telling whether the
    row's header carries those columns.  With ``places`` also where a row
    stands: ``line``, the number of its line from 0, and the fields
    ``index_at`` and ``index2_at`` of its indexes from 1 (0 without them).
    """
    staged = _section_rows_v2(sheets.select(*keep, "content"))
    return _explode_rows(staged, list(keep), places)


def parse_sheets_v1(sheets: DataFrame, keep: tuple[str, ...] = ("sheet_path", "run_folder")) -> DataFrame:
    """Data rows by the legacy rule: everything after the first ``[Data]`` line to the end of file."""
    staged = _section_rows_v1(sheets.select(*keep, "content"))
    return _explode_rows(staged, list(keep))


def sheet_columns(parsed: DataFrame) -> DataFrame:
    """Project parsed rows to the public column list (sheet_path, row_no, 14 sheet columns)."""
    return parsed.select("sheet_path", "row_no", *SHEET_COLUMNS)


def header_check(sheets: DataFrame) -> DataFrame:
    """Validate each sheet's first data-section header without failing the facility run.

    One row per sheet: ``has_data`` (a data section exists, if only its opening line), ``missing`` (the
    required columns absent, in the fixed order), ``has_lane``, ``has_index2``.
    Header names are trimmed and compared case-sensitively.
    """
    staged = _section_rows_v2(sheets.select("sheet_path", "content"))
    required = ", ".join(f"'{c}'" for c in REQUIRED_SHEET_COLUMNS)
    names = f"transform(coalesce(first_header, cast(array() AS array<string>)), h -> trim(BOTH {_WS} FROM h))"
    return staged.select(
        "sheet_path",
        F.col("has_section").alias("has_data"),
        F.expr(f"filter(array({required}), c -> NOT array_contains({names}, c))").alias("missing"),
        F.expr(f"array_contains({names}, 'Lane')").alias("has_lane"),
        F.expr(f"array_contains({names}, 'index2')").alias("has_index2"),
    )
