"""Readers and writers for the formats the jobs consume and produce."""

from loomstat.sources.tables import read_table
from loomstat.sources.delimited import (
    scan_text_lines,
    scan_positional,
    scan_csv_with_schema,
    scan_csv_inferred,
    inferred_schema_report,
)
from loomstat.sources.partitioned import scan_partition
from loomstat.sources.sinks import write_csv, write_csv_by_key, stringify_arrays

__all__ = [
    "read_table",
    "scan_text_lines",
    "scan_positional",
    "scan_csv_with_schema",
    "scan_csv_inferred",
    "inferred_schema_report",
    "scan_partition",
    "write_csv",
    "write_csv_by_key",
    "stringify_arrays",
]
