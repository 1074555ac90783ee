"""Exact duplicates against SQL and on odd rows."""

import duckdb

from panelcast.llm import exact_dedup

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def test_matches_sql_over_the_documents(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    got = exact_dedup.find_exact_copies(spark, sf001).select(*COLUMNS).collect()
    assert sorted(map(tuple, got)) == sorted(con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall())


def test_nulls_case_ties_and_clashing_columns(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "Straße É", 0), (4, "STRAßE É", 0), (5, "straße é", 0), (5, "straße é", 0),
            (None, "alone", 0), (None, "x" * 100_000, 0), (9, "X" * 100_000, 0)]
    got = exact_dedup.exact_copies(spark.createDataFrame(rows, "doc_id long, text string, keep_id int")).collect()
    assert sorted(((r.doc_id or 0), r.keep_id, r.group_size, r.kept) for r in got if r.keep_id is not None) == [
        (0, 9, 2, False), (1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True),
        (5, 5, 2, True), (5, 5, 2, True), (9, 9, 2, True)]
    assert [(r.doc_id, r.group_size, r.kept) for r in got if r.keep_id is None] == [(None, 1, True)]


def test_empty_table(spark):
    assert exact_dedup.exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
