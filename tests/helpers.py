"""Comparison helpers: Spark results against DuckDB SQL or plain Python."""

import math

import duckdb

FEEDS = ("season_stats", "weekly_stats", "id_crosswalk", "snap_games", "injury_reports", "draft_picks",
         "combine_results", "player_payloads", "stat_payloads", "college_payloads")


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows_of(df, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
