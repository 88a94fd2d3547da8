"""Command line: run one job and write its result.

    python -m termtally.cli bag_of_words --tables /data/corpus --out /data/out/bow --format text
    python -m termtally.cli text_folder_reports --folder /data/texts --path /data/reports --prefix in --vocabulary words.txt
    python -m termtally.cli merge_term_counts_in_place --tables /data/corpus --path /data/counts --out /data/changes

A job reads the tables in ``--tables``, or text files in ``--folder``.  Jobs that
store something by themselves, such as count files, reports or quarantined lines,
do so in ``--path``.  ``--out`` receives the job's result; ``--format text`` writes
report jobs (those with a ``line`` column) as text lines in report order.  The
default mode fails when the output exists; pass ``--mode overwrite`` to replace it.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame

from termtally.plans import (
    analytics,
    approx,
    attribution,
    counts,
    feeds,
    models,
    nightly,
    parameters,
    reports,
    similarity,
    stored,
    text_folder,
    timeline,
    tokens,
    topics,
    withdrawal,
    wording,
)
from termtally.session import build_session
from termtally.sources.reports import write_lines

MODULES = (analytics, approx, attribution, counts, feeds, models, nightly, parameters, reports, similarity, stored, text_folder,
           timeline, tokens, topics, withdrawal, wording)

# Order of report lines for jobs whose result is a text report.
REPORT_ORDER = {
    "prefix_distribution": ["is_total", "doc"],
    "prefix_distribution_from_stored_counts": ["is_total", "doc"],
    "source_prefix_distribution": ["is_total", "source"],
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the job modules that takes a session and a folder to read."""
    found = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if callable(value) and getattr(value, "__module__", "") == module.__name__ and not name.startswith("_"):
                if list(signature(value).parameters)[:2] in (["spark", "tables_dir"], ["spark", "folder"]):
                    found[name] = value
    return found


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="termtally")
    parser.add_argument("job", choices=sorted(known))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding the <table>.parquet inputs")
    source.add_argument("--folder", help="folder of text files")
    parser.add_argument("--out", help="output folder for the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists")
    parser.add_argument("--master", default=None)
    parser.add_argument("--path", help="where the job keeps what it stores by itself")
    parser.add_argument("--prefix", help="count terms that start with this")
    parser.add_argument("--vocabulary", help="text file with the vocabulary's words, in order")
    parser.add_argument("--names", nargs="+", help="documents to read from the folder")
    parser.add_argument("--days", nargs="+", help="days to count again")
    parser.add_argument("--source", help="feed to withdraw")
    args = parser.parse_args(argv)

    job = known[args.job]
    accepted = signature(job).parameters
    options = {name: getattr(args, name) for name in ("path", "prefix", "names", "days", "source") if getattr(args, name) is not None}
    if args.vocabulary:
        options["vocabulary"] = Path(args.vocabulary).read_text().split()
    if unknown := [name for name in options if name not in accepted]:
        parser.error(f"{args.job} takes no {', '.join(unknown)}")
    if ("folder" in accepted) != bool(args.folder):
        parser.error(f"{args.job} reads {'--folder' if 'folder' in accepted else '--tables'}")
    if not args.out and "path" not in options:
        parser.error("name --out for the result, or --path for what the job stores")
    if "mode" in accepted:
        options["mode"] = args.mode

    spark = build_session(args.master, app_name=f"termtally-{args.job}")
    df = job(spark, args.folder or args.tables, **options)
    if not args.out:
        return
    if args.format == "text":
        if "line" not in df.columns:
            raise SystemExit(f"{args.job} has no report line; use another format")
        write_lines(df, args.out, REPORT_ORDER.get(args.job, [df.columns[0]]), mode=args.mode)
    else:
        df.write.mode(args.mode).format(args.format).save(args.out)


if __name__ == "__main__":
    main()
