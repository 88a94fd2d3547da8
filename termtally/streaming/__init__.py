"""Structured Streaming jobs over a folder of arriving line files.

Each job reads Parquet files with the ``doc_lines`` schema as they land in a
folder, keeps its running state in the checkpoint folder, and writes what a
micro-batch changed to an output table.  A stopped job resumes from its
checkpoint without losing or double counting lines.
"""

from termtally.streaming.jobs import (
    hourly_vocab_counts_stream,
    latest_rows,
    latest_version_vectors_stream,
    prefix_distribution_stream,
    read_line_stream,
    run_first_seen_terms,
    run_late_line_quarantine,
    run_to_table,
    term_counts_stream,
)

__all__ = [
    "hourly_vocab_counts_stream",
    "latest_rows",
    "latest_version_vectors_stream",
    "prefix_distribution_stream",
    "read_line_stream",
    "run_first_seen_terms",
    "run_late_line_quarantine",
    "run_to_table",
    "term_counts_stream",
]
