"""The corpus tables, read with explicit schemas.

* ``doc_lines``: one row per delivered line (doc, version, line_no, text,
  source, written_at, ingested_at).  Rows equal in (doc, version, line_no) are
  re-deliveries of one line; a higher version replaces the whole document.
* ``doc_manifest``: the file listing, one row per listed document version.
* ``stored_counts``: raw ``term<TAB>count`` lines of count files written earlier.
* ``doc_topics``: topic labels given by annotators.
* ``vocab_lists``: stored ordered vocabularies (list_id, list_name, pos, term).
* ``prefix_requests``: prefixes users asked distributions for.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column names and types of each table, as DDL.
TABLE_SCHEMAS: dict[str, str] = {
    "doc_lines": "doc string, version int, line_no bigint, text string, source string, "
        "written_at timestamp, ingested_at timestamp",
    "doc_manifest": "doc string, version int, path string, n_bytes bigint, listed_at timestamp",
    "stored_counts": "doc string, version int, line_no bigint, line string",
    "doc_topics": "doc string, topic string, annotator string, labeled_at timestamp",
    "vocab_lists": "list_id bigint, list_name string, pos int, term string",
    "prefix_requests": "request_id bigint, prefix string, min_length int, requested_at timestamp",
}

# Tables whose text is tokenised, with the key they are spread on when a scan
# has fewer splits than the cluster has cores (see ``read_table``).  Spreading
# on the full line key lets the later copy-dropping aggregate, which groups by
# that key, reuse the partitioning instead of shuffling the text again.
_TEXT_TABLES = {"doc_lines": ["doc", "version", "line_no"]}


def read_parquet_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none.  Any other failure to read it is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_schema(name: str) -> StructType:
    """The StructType of a table (needs an active SparkSession to parse the DDL)."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def check_schema(spark: SparkSession, path: str, expected: StructType) -> None:
    """Raise ValueError if the stored file's columns or types differ from ``expected``.

    Only the Parquet footer is read.
    """
    found = spark.read.parquet(path).schema
    want = {f.name: f.dataType for f in expected.fields}
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise ValueError(f"schema mismatch in {path}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str, strict: bool = False,
               spread: bool = True) -> DataFrame:
    """Read one table with its explicit schema (types are never inferred).

    With ``strict``, the file's own schema is checked first and a mismatch
    raises.  With ``spread``, a text table stored as fewer splits than the
    session's default parallelism (a small file of one row group) is
    redistributed round-robin so tokenising runs on every core; a large table
    already has enough splits and is left alone.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(tables_dir, name)
    if strict:
        check_schema(spark, path, table_schema(name))
    df = spark.read.schema(schema).parquet(path)
    if spread and name in _TEXT_TABLES:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores, *_TEXT_TABLES[name])
    return df
