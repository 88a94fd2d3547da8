"""termtally: word counting over large text corpora, built on Spark DataFrames.

The library turns delivered lines of text documents into term counts, dense
count vectors over fixed vocabularies, ranked term distributions and the text
reports built from them.  Every operator is a DataFrame-to-DataFrame function
composed of built-in Spark expressions, so the same code runs in local mode and
on a cluster.

Layout:

* ``functions``  - column expressions (tokenising, normalising, report lines)
* ``sources``    - table readers with explicit schemas, count files, reports
* ``operators``  - corpus cleaning, tokens, counts, vectors, rankings
* ``plans``      - complete jobs that read the tables and return a DataFrame
* ``streaming``  - Structured Streaming and incremental batch jobs
"""

from termtally.vocabulary import DEFAULT_VOCABULARY

__all__ = ["DEFAULT_VOCABULARY"]
