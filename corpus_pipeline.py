"""From raw documents to training tokens, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written to
shared storage and read again as the next stage's documents:

1. ``languages`` drops documents whose language can't be told.
2. ``lines`` removes lines that repeat an earlier line, and documents of which nothing is left.
3. ``near_duplicates`` keeps one document of each group of near copies.
4. ``benchmark`` drops documents that hold passages of the benchmark.
5. ``tokens`` encodes what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe, decontaminate, language_id, line_dedup, simhash
from panelcast.llm.common import only_listed, read_table, stored
from panelcast.session import new_run_dir

#: Documents whose best language is less likely than this are dropped.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = language_id.learn_languages(docs.select("doc_id", "text", "lang"), language_id.piece_file())
    rows = language_id.with_language(docs.select(F.struct("*").alias("row"), "text"), model)
    return rows.where((F.col("language.lang_pred") != language_id.UNKNOWN) & (
        F.col("language.score") >= LEAST_SCORE)).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return line_dedup.drop_lines(docs, line_dedup.repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    found = decontaminate.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return only_listed(docs, found.where("n_hit = 0").select("doc_id", "text_key"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return bpe.encode_texts(docs, bpe.word_bpe_file()).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("languages", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result has a document's token ids in each row."""
    run_dir = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"{run_dir}/{name}")
    return docs
