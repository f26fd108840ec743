"""Silver and gold tables as Snappy Parquet partitioned by term, replaced without deleting anything.

A table is a folder `<root>/<name>` with one sub-folder for each write, `version=<v>/term=<t>`, and a log,
`_published`, that says which term folders make up each state of the table.  A write adds its files first and
then one row to the log, so readers see all of it or none, a failed write changes nothing, and
readers of the state before it are not disturbed.  Files of earlier states stay until the owner of the storage removes them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.schemas import TABLE_SCHEMAS
from quorum.sources.folders import new_folder_name

LOG = "number bigint, version string, folders array<struct<term: int, folder: string>>"
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every state that a table has had: its number, the version that made it and its term folders."""
    return spark.read.schema(LOG).json(f"{table_path(root, name)}/_published")


def _current(spark: SparkSession, root: str, name: str):
    """The latest state of a table, None if it was never written."""
    try:
        return published(spark, root, name).orderBy(F.desc("number"), F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def table_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders of a table's current state, one for each term.

    `spark.read.option("basePath", <root>/<name>).parquet(*folders)` opens them anywhere.
    """
    state = _current(spark, root, name)
    if state is None:
        raise FileNotFoundError(f"no table {name} under {root}")
    return [f"{table_path(root, name)}/{folder}" for _, folder in state["folders"]]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current state of a silver or gold table with its declared schema and column order.

    An empty table gives no rows; a missing table is an error.
    """
    schema, folders = TABLE_SCHEMAS[name], table_folders(spark, root, name)
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", table_path(root, name))
    return reader.parquet(*folders).select(*schema.fieldNames())


def stage_table(df: DataFrame, root: str, name: str, spread: bool = False) -> str:
    """Write rows of a table as a new version that no reader sees yet; returns its name for `publish`.

    The rows are rebalanced on `term` first, so that each term folder gets a few
    well-sized files rather than one per input task; AQE splits large terms.  Rows that are `spread` well enough
    are written as they lie: tasks keep a file open for each term, up to `OPEN_FILES`, and sort rows by term only if there are more.
    """
    version = new_folder_name("version")
    rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[name].fields])
    writer = (rows if spread else rows.hint("rebalance", "term")).write.mode("errorifexists")
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(WRITERS)
    if spread:
        conf.set(WRITERS, OPEN_FILES)
    try:
        writer.option("compression", "snappy").partitionBy("term").parquet(f"{table_path(root, name)}/{version}")
    finally:
        conf.set(WRITERS, before)
    return version


def read_version(spark: SparkSession, root: str, name: str, version: str) -> DataFrame:
    """The rows of one written version, published or not."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{table_path(root, name)}/{version}").select(*schema.fieldNames())


def publish(spark: SparkSession, root: str, name: str, version: str, terms: list[int | None] | None = None) -> None:
    """Make a staged version the current state of its table.

    With `terms`, only these are taken from it (or dropped where it has no rows of them); the others stay as they are, their files untouched.
    """
    state = _current(spark, root, name)
    written = [row["term"] for row in read_version(spark, root, name, version).select("term").distinct().collect()]
    folder = lambda term: f"{version}/term={'__HIVE_DEFAULT_PARTITION__' if term is None else term}"
    folders = [(term, folder(term)) for term in written if terms is None or term in terms]
    if terms is not None and state is not None:
        folders += [(term, path) for term, path in state["folders"] if term not in terms]
    row = (state["number"] + 1 if state else 1, version, folders)
    spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").json(f"{table_path(root, name)}/_published")


def write_table(df: DataFrame, root: str, name: str, spread: bool = False) -> None:
    """Write a whole table partitioned by term, in place of the one that may be there.

    `df` may read the table that it replaces.
    """
    publish(df.sparkSession, root, name, stage_table(df, root, name, spread))


def written_counts(spark: SparkSession, root: str, names) -> DataFrame:
    """Rows per table and term of written tables, read back from storage.

    Only the `term` partition column is read, so this costs a metadata-sized scan.
    """
    out = None
    for name in names:
        part = (
            read_table(spark, root, name)
            .groupBy("term")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "term", "n_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out
