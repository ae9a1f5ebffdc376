"""Shared intermediate frames of the jobs, built lazily from the facility catalog.

``StatsFrames`` and ``ReportFrames`` name the intermediate tables once so
that each query composes the same operators; Spark plans each query as one
lazy DataFrame and reuses exchanges inside it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from laneqc.operators import bclconvert as bcl
from laneqc.operators import projects as proj
from laneqc.operators import stats as st
from laneqc.sources.samplesheet import parse_sheets_v2
from laneqc.sources.text_reports import index_summary_blocks


class StatsFrames:
    """Frames of the older software generation over given stats and sheet tables."""

    def __init__(self, stats: DataFrame, sheets: DataFrame | None = None):
        self.stats = stats
        self.sheets = sheets

    @cached_property
    def lanes(self) -> DataFrame:
        return st.numbered_lanes(self.stats)

    @cached_property
    def lane_summary(self) -> DataFrame:
        return st.lane_summary(self.lanes)

    @cached_property
    def samples(self) -> DataFrame:
        return st.extract_samples(self.stats, with_positions=True)

    @cached_property
    def summary(self) -> DataFrame:
        return st.sample_summary(self.samples, self.lane_summary)

    @cached_property
    def unknown(self) -> DataFrame:
        return st.extract_unknown(self.stats)

    @cached_property
    def unknown_sum(self) -> DataFrame:
        return st.unknown_sum(self.unknown)

    def unknown_topn(self, n: int = 20) -> DataFrame:
        return st.unknown_topn(self.unknown_sum, n)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        if self.sheets is None:
            raise ValueError("no sample sheets given")
        return parse_sheets_v2(self.sheets)

    @cached_property
    def run_folders(self) -> DataFrame:
        return self.stats.select("RunId", "run_folder")

    @cached_property
    def projects(self) -> DataFrame:
        return proj.run_projects(self.sheet_rows, self.run_folders)

    @cached_property
    def joined(self) -> DataFrame:
        return proj.join_project(self.summary, self.projects)

    @cached_property
    def project_reads(self) -> DataFrame:
        return proj.project_reads(self.joined)


class ReportFrames:
    """Frames of the newer software generation over the four report tables."""

    def __init__(self, demux=None, quality=None, unknown=None, hopping=None, sheets=None, summaries=None):
        self.demux = demux
        self.quality = quality
        self.unknown = unknown
        self.hopping = hopping
        self.sheets = sheets
        self.summaries = summaries

    @cached_property
    def demux_combined(self) -> DataFrame:
        return bcl.demux_stats_combined(self.demux)

    @cached_property
    def quality_combined(self) -> DataFrame:
        return bcl.quality_metrics_combined(self.quality)

    @cached_property
    def quality_sample(self) -> DataFrame:
        return bcl.quality_by_sample(self.quality)

    @cached_property
    def joined_quality(self) -> DataFrame:
        return bcl.join_quality(self.demux_combined, self.quality_sample)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return parse_sheets_v2(self.sheets)

    @cached_property
    def merged(self) -> DataFrame:
        return bcl.merge_known_samples(self.joined_quality, bcl.sheet_names(self.sheet_rows))

    def top_unknown(self, n: int = 200) -> DataFrame:
        return bcl.top_unknown(self.unknown, n)

    @cached_property
    def hopped(self) -> DataFrame:
        return bcl.index_hopping(self.hopping)

    @cached_property
    def hop_matrix(self) -> DataFrame:
        return bcl.hop_matrix(self.hopped)

    @cached_property
    def blocks(self) -> DataFrame:
        return index_summary_blocks(self.summaries)
