"""Column helpers and stored intermediate tables that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_ascii_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character left alone."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def id_bucket(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def text_key(text: Column) -> Column:
    """A 64-bit hash that, next to the document id, tells rows with a repeated id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def with_key(docs: DataFrame) -> DataFrame:
    """(row, id, key): each row of ``docs`` whole, so that no column can clash, with what identifies it."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))


def only_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose (doc_id, text_key) is in ``listed``; all columns stay."""
    rows = with_key(docs)
    same = (rows["key"] == listed["text_key"]) & rows["id"].eqNullSafe(listed["doc_id"])
    return rows.join(listed, same, "left_semi").select("row.*")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
