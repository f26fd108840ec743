"""Values taken from file paths of the landing folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def term_from_path(path: Column) -> Column:
    """Term number of the last `term<digits>` or `term=<digits>` in a path; NULL if none.

    Taking the last match keeps copies such as `archive/term2_copy/mps/4/term4_mps.json`
    in their own term, and accepts the `term=9` folders written by partitioned writes.
    """
    return F.regexp_extract(path, r".*term=?([0-9]+)", 1).try_cast("int")


def file_name(path: Column) -> Column:
    """Last path component."""
    return F.regexp_extract(path, r"([^/]*)$", 1)
