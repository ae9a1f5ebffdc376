"""The v2 sheet parser equals a plain-Python reading of the section rules on generated sheets.

The sheets are made up for the test: random sections, blank lines, line
endings, padding and short rows.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from laneqc.sources.samplesheet import parse_sheets_v2, sheet_columns
from tests.test_text_sources import python_v2

COLUMNS = ["Lane", "Sample_ID", "Sample_Name", "index", "index2", "Sample_Project", "Description"]
SECTIONS = ["[Header]", "[Reads]", "[Settings]", "[Data]", "[data]", "[BCLConvert_Data]", "[Cloud_Data]"]
field = st.text(alphabet="ACGTab01_- ", max_size=6).map(str.strip)


@st.composite
def sheet(draw):
    lines = []
    for _ in range(draw(st.integers(1, 4))):
        name = draw(st.sampled_from(SECTIONS))
        lines.append(name + draw(st.sampled_from(["", ",,", "  "])))
        if name in ("[Data]", "[data]", "[BCLConvert_Data]"):
            header = draw(st.lists(st.sampled_from(COLUMNS), min_size=1, max_size=7, unique=True))
            lines.append(",".join(header))
            for _ in range(draw(st.integers(0, 5))):
                if draw(st.booleans()) and draw(st.booleans()):
                    lines.append(draw(st.sampled_from(["", "   "])))
                    continue
                n = draw(st.integers(1, len(header)))
                lines.append(",".join(draw(field) for _ in range(n)) + draw(st.sampled_from(["", " "])))
        else:
            lines += draw(st.lists(st.sampled_from(["Key,Value", "151", ""]), max_size=3))
    text = draw(st.sampled_from(["\n", "\r\n"])).join(lines)
    return text + draw(st.sampled_from(["", "\n", "\r\n"]))


@settings(max_examples=4, deadline=None)
@given(st.lists(sheet(), min_size=1, max_size=40))
def test_v2_matches_plain_python(spark, contents):
    rows = [(f"/s/{i}.csv", "/s", c) for i, c in enumerate(contents)]
    df = spark.createDataFrame(rows, "sheet_path string, run_folder string, content string")
    got = {}
    for r in sheet_columns(parse_sheets_v2(df)).collect():
        got.setdefault(r["sheet_path"], []).append(r)
    for path, _, content in rows:
        want = python_v2(content)
        mine = sorted(got.get(path, []), key=lambda r: r["row_no"])
        assert [r["row_no"] for r in mine] == list(range(1, len(want) + 1)), content
        for r, w in zip(mine, want):
            assert all(r[c] == w.get(c) for c in COLUMNS), content
