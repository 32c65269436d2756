"""Reading, storing, snapshotting, publishing and exporting tables.

A stored table or extract has one path of its own, which any tool can read. A rerun
writes its result beside it first and then takes the path over, so that readers see
the last complete run and no other. What stood there before is kept under
``_replaced`` in the same folder, which readers skip; delete it when it is no longer needed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as one Parquet file or folder under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with a declared schema (the known one by default)."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def insert_typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns to ``schema`` by position and convert each to its declared type.

    This is what an ``INSERT INTO t SELECT ...`` into a typed table does: the
    n-th column of ``df`` lands in the n-th field of ``schema``.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"{len(df.columns)} columns cannot fill a table of {len(schema.fields)} columns"
        )
    return df.select(
        [F.col(f"`{src}`").cast(field.dataType).alias(field.name) for src, field in zip(df.columns, schema.fields)]
    )


def file_system(spark: SparkSession, path: str):
    """The file system that ``path`` lies in, and its class of paths."""
    make_path = spark._jvm.org.apache.hadoop.fs.Path
    return make_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), make_path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a free path in a folder that exists."""
    files, path = file_system(spark, target)
    if not files.rename(path(source), path(target)):
        raise OSError(f"could not move {source} to {target}")


def take_over(spark: SparkSession, ready: str, folder: str, name: str) -> None:
    """Put the finished file or folder ``ready`` in the place of ``folder/name`` and keep what stood there."""
    files, path = file_system(spark, folder)
    if files.exists(path(f"{folder}/{name}")):
        replaced = f"{folder}/_replaced/{time.time_ns():020d}"
        files.mkdirs(path(replaced))
        move(spark, f"{folder}/{name}", f"{replaced}/{name}")
    move(spark, ready, f"{folder}/{name}")


def staging_path(folder: str) -> str:
    """A path for unfinished output that no reader of ``folder`` sees."""
    return f"{folder}/_staged/{uuid.uuid4().hex}"


def store_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Store ``df`` as table ``name`` under ``folder``, replacing an earlier one, and return the stored copy.

    ``df`` may read the table that it replaces. A run that is cut off leaves the table as it was.
    """
    folder = folder.rstrip("/")
    staged = staging_path(folder)
    df.write.parquet(staged)
    take_over(df.sparkSession, staged, folder, name)
    return stored_table(df.sparkSession, folder, name)


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` under ``folder``: a plain Parquet read of its path."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query (``CREATE OR REPLACE VIEW``); reads re-evaluate it lazily."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


# CSV options for extracts: NULL is written as nothing and empty text as "", quotes are doubled, and blanks stay.
EXTRACT_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}
# For reading, no text stands for NULL, as an empty field already does.
READ_OPTIONS = {**EXTRACT_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def export_extract(df: DataFrame, folder: str, name: str, order: Sequence[Column] = ()) -> str:
    """Write ``df`` in ``order`` as the CSV file ``name.csv`` with a header line, and return its path.

    The path stays the same from run to run, so that a dashboard can be tied to it.
    As an extract is one file, one task sorts and writes it.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    staged = staging_path(folder)
    one = df.repartition(1)
    (one.sortWithinPartitions(*order) if order else one).write.options(**EXTRACT_OPTIONS).csv(staged)
    files, path = file_system(spark, staged)
    (part,) = files.globStatus(path(f"{staged}/part-*"))
    take_over(spark, part.getPath().toString(), folder, f"{name}.csv")
    files.delete(path(staged), True)
    return f"{folder}/{name}.csv"


def has_line_breaks(df: DataFrame) -> bool:
    """Whether a text of ``df`` runs over several lines."""
    texts = [F.coalesce(F.col(f.name).rlike("[\r\n]"), F.lit(False)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    return bool(texts) and not df.filter(reduce(Column.__or__, texts)).isEmpty()


def read_extract(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read an extract written by :func:`export_extract` back with its schema.

    If no text has ``line_breaks``, several tasks share the file; else one must read it all.
    """
    return spark.read.options(**READ_OPTIONS).option("multiLine", line_breaks).schema(schema).csv(path)
