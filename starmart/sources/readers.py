"""Readers for the three physical forms a warehouse source arrives in.

* delimited text with a header line, every column read as text (no inference);
* headerless delimited text read positionally against a declared schema;
* Parquet, as one file or as a directory of files.

Each reader returns a lazy DataFrame. A missing path fails at once with Spark's
``PATH_NOT_FOUND`` error instead of yielding an empty table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SEPARATORS_IN_NAME = re.compile(r"[ \-]+")


def clean_header(name: str) -> str:
    """Trim a header name and turn inner runs of spaces or hyphens into ``_``.

    ``" mode_name"`` becomes ``mode_name``, ``Median Age`` becomes ``Median_Age``
    and ``Foreign-born`` becomes ``Foreign_born``.
    """
    return _SEPARATORS_IN_NAME.sub("_", name.strip())


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    clean_headers: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Delimited text with a header line; every column is a nullable string.

    Quoted fields may hold the separator. Values are not trimmed, and an empty
    unquoted field reads as NULL.
    """
    df = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("encoding", encoding)
        .option("multiLine", False)
        .csv(path)
    )
    if clean_headers:
        df = df.toDF(*[clean_header(c) for c in df.columns])
    return df


def read_positional(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Headerless delimited text read by position against ``schema``.

    A field that does not fit its declared type (an id that is not an integer in
    range, for example) becomes NULL while the rest of the line is kept. The
    strings ``\\N`` and ``-`` stay text: no null marker other than the empty
    field is configured.
    """
    return spark.read.schema(schema).option("header", False).option("sep", sep).option("mode", "PERMISSIVE").csv(path)


def read_parquet_dataset(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """One Parquet file of any name, or every ``*.parquet`` file of a directory, as one table.

    Files of other kinds in a directory are skipped; a directory without any
    Parquet file raises. Hive-style partition directories are discovered. With
    ``schema`` the footers are not consulted for the column list.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(where) and files.getFileStatus(where).isFile():
        return reader.parquet(path)
    df = reader.option("pathGlobFilter", "*.parquet").parquet(path)
    # Only the number of files crosses from the JVM, not their names.
    if not len(df._jdf.inputFiles()):
        raise FileNotFoundError(f"no *.parquet file in {path}")
    return df
