"""Exact duplicates: which document of each group of equal texts stays.

Equal texts meet in three steps, so that no task sees more of a text's copies than
there are tasks before it: each task first combines its own copies, salted groups
combine what the tasks found, and one last step combines the salts' winners. Every
step groups by the digest and the full text, so different texts never merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import fold_ascii_case, read_table

SALTS = 16

EXACT_COPIES_SQL = """
WITH t AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
), g AS (SELECT folded, max(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY folded)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(folded) AS text_sha256
FROM t JOIN g USING (folded)
"""


def combine_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct text of ``docs`` (doc_id, text): text_sha256, keep_id, group_size.

    Texts are compared after lower-casing A-Z; a null text counts as empty. The
    largest doc_id stays; null ids lose to any other.
    """
    text = fold_ascii_case(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", text.alias("body")).select(
        "doc_id", "body", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"),
        (F.spark_partition_id() % salts).alias("salt"))
    salted = rows.groupBy("salt", "text_sha256", "body").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return salted.groupBy("text_sha256", "body").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")).drop("body")


def exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Rows that repeat a staying doc_id with the same text are the same document and
    are all marked kept. An empty table gives an empty result; other columns of
    ``docs`` are not read.
    """
    winners = combine_copies(docs, salts)
    text = fold_ascii_case(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    return rows.join(winners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts in ``documents``."""
    return exact_copies(read_table(spark, data_dir, "documents"))
