"""laneqc: sequencing-run quality control on Spark.

Reads the statistics that base-calling and sample-splitting software leaves
behind (nested statistics documents, CSV reports, sectioned sample sheets,
index-summary text, manifests) for one run or for every run of a facility,
and computes per-lane, per-sample and per-project QC tables and chart-ready
datasets.  Every operator takes and returns Spark DataFrames and is built
from Catalyst expressions, so the work is planned, partitioned and shuffled
by Spark.
"""

__version__ = "0.1.0"
