"""Reading, creating and snapshotting the stored tables.

Stored tables are Parquet folders. Logs are partitioned by the UTC start date
(``start_date``) so that time-bounded reports prune whole folders; the other
tables are small enough per row to be read whole. Parquet has no DELETE or
MERGE, so changes to conversations and messages are written as a new
snapshot folder, never over the folder being read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern import schemas
from lantern.functions.text import utc_date
from lantern.session import shared_dir

LOG_PARTITION = "start_date"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read a Parquet table, keeping only ``columns`` so the scan is pruned."""
    df = spark.read.parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables of one folder by name."""
    return {name: read_table(spark, table_path(tables_dir, name)) for name in names}


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """An empty DataFrame with the given DDL schema."""
    return spark.createDataFrame([], ddl)


STORED_SCHEMAS = {
    "inference_logs": (schemas.INFERENCE_LOGS_STORED, LOG_PARTITION),
    "chat_conversations": (schemas.CHAT_CONVERSATIONS, None),
    "chat_messages": (schemas.CHAT_MESSAGES, None),
}


def read_stored(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A stored table of a warehouse folder, read with its declared schema.

    The schema is given rather than inferred, so a table with no rows yet
    (an empty, partitioned log table has no data files) still reads.
    """
    ddl, _ = STORED_SCHEMAS[name]
    return spark.read.schema(ddl).parquet(f"{warehouse.rstrip('/')}/{name}")


def ensure_tables(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """Create the three stored tables as empty Parquet folders if absent.

    Safe to repeat: an existing folder is left as it is. Returns the path of
    each table.
    """
    paths = {}
    for name, (ddl, partition) in STORED_SCHEMAS.items():
        path = f"{warehouse.rstrip('/')}/{name}"
        paths[name] = path
        try:
            spark.read.schema(ddl).parquet(path).limit(0).collect()
        except AnalysisException:
            writer = empty_table(spark, ddl).write.mode("ignore")
            if partition:
                writer = writer.partitionBy(partition)
            writer.parquet(path)
    return paths


def with_log_partition(logs: DataFrame) -> DataFrame:
    """Add the ``start_date`` partition column (UTC date of ``started_at``)."""
    return logs.withColumn(LOG_PARTITION, utc_date(F.col("started_at")))


MAX_ROWS_PER_FILE = 5_000_000


def append_logs_partitioned(logs: DataFrame, path: str) -> None:
    """Append log rows to a log table folder partitioned by UTC start date.

    No shuffle by date: a batch is mostly one day, and shuffling by date
    would hand that whole day to one writer. Each task writes its own rows
    into their date folders (Spark sorts each task's rows by date first),
    with files capped at ``MAX_ROWS_PER_FILE`` rows. Each file carries a Bloom
    filter of its ids, as small as they allow, so that a look-up of a few ids
    skips most files.
    """
    (
        with_log_partition(logs)
        .write.mode("append")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .option("parquet.bloom.filter.enabled#id", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .partitionBy(LOG_PARTITION)
        .parquet(path)
    )


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new snapshot folder and return it read back.

    The folder must be new: a snapshot is never written over the folder a
    plan is still reading.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, store it as Parquet in the shared folder, read it back.

    Used where a result feeds several later steps or must not be computed
    twice (a parsed batch, model-call outcomes). Unlike ``checkpoint()`` on a
    DataFrame, which evaluates the plan once to count it and again to save
    it, this runs the plan a single time; the files are columnar and live
    under the session's shared checkpoint folder, which survives the loss
    of an executor.
    """
    path = _copy_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def stored_once(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``materialize``, for results needed only inside a ``with`` block.

    The stored copy is deleted when the block ends, so that a stream that
    stores something for every micro-batch does not fill the disk.
    """
    spark = df.sparkSession
    path = _copy_path(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        copy = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        copy.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(copy, True)


def newest_number(spark: SparkSession, folder: str, below: int | None = None) -> int | None:
    """The largest number among a folder's subfolders that hold a complete table.

    For tables of which every version is a numbered folder. With ``below``,
    only smaller numbers count; None if there is none.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path(folder))] if files.exists(path(folder)) else []
    numbers = sorted((int(n) for n in names if n.isdigit() and (below is None or int(n) < below)), reverse=True)
    return next((n for n in numbers if files.exists(path(f"{folder}/{n:012d}/_SUCCESS"))), None)


def _copy_path(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/materialized/{name}-{uuid.uuid4().hex[:12]}"
