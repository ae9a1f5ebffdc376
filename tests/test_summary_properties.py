"""The index-summary parser equals a plain-Python reading of its block rules on generated texts.

The texts are made up for the test: blocks with and without value lines,
repeated lanes, padding, CRLF endings and per-sample tables.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from laneqc.sources.text_reports import index_summary_blocks

WS = " \t\r\n\x0b\x0c"


def python_blocks(content):
    """{lane: (total, pf)} by the block rules; the later block of a lane wins."""
    lines = [line[:-1] if line.endswith("\r") else line for line in content.split("\n")]
    out = {}
    for i in range(len(lines) - 2):
        if not lines[i].startswith("Lane") or lines[i + 1].startswith("Lane") or lines[i + 2].startswith("Lane"):
            continue
        key = lines[i].split(",", 1)[0].replace("Lane", "").strip(WS)
        lane = int(key) if key.lstrip("-").isdigit() else None
        hdr = [h.strip(WS) for h in lines[i + 1].split(",")]
        val = lines[i + 2].split(",")

        def pick(name):
            if name not in hdr or hdr.index(name) >= len(val):
                return None
            text = val[hdr.index(name)].strip(WS)
            return int(text) if text.lstrip("-").isdigit() else None

        out[lane] = (pick("Total Reads"), pick("PF Reads"))
    return out


@st.composite
def summary(draw):
    lines = []
    for _ in range(draw(st.integers(0, 6))):
        lines.append(f"Lane {draw(st.integers(1, 4))}" + draw(st.sampled_from(["", ",,", ",x"])))
        if draw(st.integers(0, 5)) == 0:
            continue  # a block cut short
        names = draw(st.permutations(["Total Reads", "PF Reads", "% Read Identified (PF)"]))
        lines.append(",".join(n + draw(st.sampled_from(["", " "])) for n in names))
        lines.append(",".join(draw(st.sampled_from([str(draw(st.integers(0, 10**9))), " 7 ", ""])) for _ in names))
        lines += draw(st.lists(st.sampled_from(["Index Number,Sample Id", "1,S1", ""]), max_size=3))
    return draw(st.sampled_from(["\n", "\r\n"])).join(lines)


@settings(max_examples=4, deadline=None)
@given(st.lists(summary(), min_size=1, max_size=40))
def test_blocks_match_plain_python(spark, texts):
    rows = [(f"/r/{i}.csv", "/r", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "summary_path string, run_folder string, content string")
    got = {}
    for r in index_summary_blocks(df).collect():
        got.setdefault(r["summary_path"], {})[r["Lane"]] = (r["Total_Reads"], r["PF_Reads"])
    for path, _, text in rows:
        assert got.get(path, {}) == python_blocks(text), text
