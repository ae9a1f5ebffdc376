"""Small text inputs: index-summary reports and manifests.

Each file arrives as one row holding its whole text, so both parsers work
inside the row with array functions and explode only the result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneqc.functions.arrays import let

_WS = r"concat(' \t\r\n', chr(11), chr(12))"


def index_summary_blocks(summaries: DataFrame) -> DataFrame:
    """Per-lane total and pass-filter read counts from index-summary text.

    A line starting with 'Lane' opens a block keyed by the text before its
    first ',' with 'Lane' removed.  The next two lines are a CSV header and a
    value line; ``Total_Reads`` and ``PF_Reads`` are the values under 'Total
    Reads' and 'PF Reads'.  A block cut short by another 'Lane' line or the
    end of the text gives no row; when a lane repeats in one file, the later
    block wins.  The file's lines are split once and bound to a lambda
    variable, so each line is visited a constant number of times.
    """
    lines = "transform(split(content, '\\n', -1), l -> regexp_replace(l, '\\r$', ''))"
    starts = (
        "filter(if(size(L) < 3, cast(array() AS array<int>), sequence(0, size(L) - 3)), "
        "i -> startswith(L[i], 'Lane') AND NOT startswith(L[i + 1], 'Lane') AND NOT startswith(L[i + 2], 'Lane'))"
    )
    block = (
        f"named_struct("
        f"'pos', i, "
        f"'lane', try_cast(trim(BOTH {_WS} FROM replace(substring_index(L[i], ',', 1), 'Lane', '')) AS int), "
        f"'hdr', transform(split(L[i + 1], ',', -1), h -> trim(BOTH {_WS} FROM h)), "
        f"'val', split(L[i + 2], ',', -1))"
    )
    latest = "filter(BK, x -> NOT exists(BK, y -> y.lane <=> x.lane AND y.pos > x.pos))"
    expr = let(lines, "L", let(f"transform({starts}, i -> {block})", "BK", latest))
    rows = summaries.select("summary_path", "run_folder", F.explode(F.expr(expr)).alias("b"))
    value = (
        "try_cast(trim(BOTH {ws} FROM try_element_at(b.val, cast(array_position(b.hdr, '{name}') AS int))) AS BIGINT)"
    )
    return rows.select(
        "summary_path",
        "run_folder",
        F.col("b.lane").alias("Lane"),
        F.expr(value.format(ws=_WS, name="Total Reads")).alias("Total_Reads"),
        F.expr(value.format(ws=_WS, name="PF Reads")).alias("PF_Reads"),
    )


def manifest_lines(manifests: DataFrame) -> DataFrame:
    """Manifest text to one row per listed path.

    Lines are split at '\\n' and stripped of surrounding white space (a
    trailing '\\r' included); blank lines are skipped but still counted in
    ``line_no`` (1-based).
    """
    rows = manifests.select(
        "manifest_path",
        F.posexplode(F.expr(f"transform(split(content, '\\n', -1), l -> trim(BOTH {_WS} FROM l))")).alias("i", "path"),
    )
    return rows.filter(F.col("path") != "").select(
        "manifest_path", (F.col("i") + 1).cast("int").alias("line_no"), "path"
    )


def check_manifest_paths(lines: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Mark each manifest line whether its path names a known file.

    ``known_paths`` has one column ``path``.  The check is an equi-join, so a
    facility-sized path list is never gathered on one machine.
    """
    known = known_paths.select("path").distinct().withColumn("found", F.lit(True))
    return lines.join(known, "path", "left").select(
        "manifest_path", "line_no", "path", F.coalesce("found", F.lit(False)).alias("found")
    )
