"""Reading landed feeds with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.schemas import FEED_SCHEMAS, feed_schema


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed feed with its declared schema (no schema inference)."""
    return spark.read.schema(feed_schema(name)).parquet(feed_path(data_dir, name))


def read_optional_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a feed that may be absent; None when it is not there."""
    try:
        return read_feed(spark, data_dir, name)
    except AnalysisException:
        return None


def feeds_version(spark: SparkSession, data_dir: str) -> int:
    """A number that changes when a file of any feed is added, removed or rewritten. File contents are not read."""
    listed = []
    for name in FEED_SCHEMAS:
        try:
            files = spark.read.format("binaryFile").load(feed_path(data_dir, name))
        except AnalysisException:  # an absent feed
            continue
        listed.append(files.select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    return reduce(DataFrame.unionByName, listed).agg(F.bit_xor("file")).first()[0] if listed else 0


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.isDirectory(hadoop_path))


def stream_feed(spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int) -> DataFrame:
    """A feed as a file stream with its declared schema, about ``bytes_per_trigger`` of files per micro-batch.

    A feed folder streams its files as they land; a feed stored as one file
    is streamed from its parent folder, filtered to that file name.
    """
    path = feed_path(data_dir, name)
    reader = spark.readStream.schema(feed_schema(name)).option("maxBytesPerTrigger", bytes_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(data_dir.rstrip("/"))
