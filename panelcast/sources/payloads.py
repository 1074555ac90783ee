"""JSON payloads fetched from web APIs, parsed with ``from_json`` (no Python per row).

Work spreads over payload rows (pages, shards, requests), so no single huge
document has to be parsed by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.functions.numeric import decimal_number

from panelcast.operators.dedupe import best_row_per_key, desc
from panelcast.spec import SKILL_POSITIONS

# Fields of one player-directory entry. Everything is read as text so that one odd
# value cannot void the whole page; integer fields are converted afterwards.
DIRECTORY_TEXT_FIELDS = (
    "full_name", "first_name", "last_name", "position", "team", "birth_date", "college",
    "height", "weight", "status", "injury_status",
)
DIRECTORY_INT_FIELDS = ("age", "years_exp", "depth_chart_order", "search_rank", "number")
DIRECTORY_COLUMNS = (
    "sleeper_id", "full_name", "first_name", "last_name", "position", "fantasy_positions",
    "team", "age", "years_exp", "birth_date", "college", "height", "weight", "status",
    "injury_status", "depth_chart_order", "search_rank", "number",
)
_DIRECTORY_ENTRY = (
    "struct<" + ",".join(f"{f}:string" for f in DIRECTORY_TEXT_FIELDS + DIRECTORY_INT_FIELDS)
    + ",fantasy_positions:array<string>>"
)
DIRECTORY_BODY_SCHEMA = f"map<string,{_DIRECTORY_ENTRY}>"

COLLEGE_RECORD_SCHEMA = (
    "array<struct<playerId:string,player:string,team:string,conference:string,"
    "category:string,statType:string,stat:string>>"
)

STATS_BODY_SCHEMA = "map<string,string>"


def ok_status(df_status: Column) -> Column:
    return df_status == F.lit(200)


def directory_entries(payloads: DataFrame, positions: Sequence[str] = SKILL_POSITIONS,
                      page_columns: Sequence[str] = ("payload_id", "fetched_at")) -> DataFrame:
    """One row per fantasy-relevant entry of every usable directory page.

    Pages that failed (status other than 200) or whose body is not a JSON object
    give no rows. An entry is kept when its ``fantasy_positions`` shares an
    element with ``positions``; a null or missing list counts as empty.
    Keeps ``page_columns`` of the page, by default those by which the newest page can win.
    """
    parsed = F.from_json(F.col("body"), DIRECTORY_BODY_SCHEMA)
    entries = (
        payloads.where(ok_status(F.col("http_status")))
        .select(*page_columns, F.explode(parsed).alias("sleeper_id", "e"))
    )
    wanted = F.array(*[F.lit(p) for p in positions])
    fp = F.coalesce(F.col("e.fantasy_positions"), F.array().cast("array<string>"))
    cols = [F.col("sleeper_id")]
    for name in DIRECTORY_COLUMNS[1:]:
        if name == "fantasy_positions":
            cols.append(F.array_join(F.col("e.fantasy_positions"), ",").alias(name))
        elif name in DIRECTORY_INT_FIELDS:
            cols.append(F.col(f"e.{name}").try_cast("int").alias(name))
        else:
            cols.append(F.col(f"e.{name}").alias(name))
    return entries.where(F.arrays_overlap(fp, wanted)).select(*page_columns, *cols)


def flatten_player_directory(payloads: DataFrame,
                             positions: Sequence[str] = SKILL_POSITIONS) -> DataFrame:
    """Flatten directory pages ``{sleeper_id: {...}}`` to one row per sleeper id.

    The entry from the newest page (latest ``fetched_at``, then highest
    ``payload_id``) wins; the choice is an aggregate, so a hot id is reduced
    map-side before the shuffle.
    """
    entries = directory_entries(payloads, positions)
    best = best_row_per_key(
        entries, ["sleeper_id"],
        [*desc(F.col("fetched_at"), timestamp=True), *desc(F.col("payload_id"))],
    )
    return best.select(*DIRECTORY_COLUMNS)


def complete_snapshots(pages: DataFrame) -> DataFrame:
    """The page that counts for each shard of the snapshots of which no page is missing.

    A snapshot is all pages with the same ``taken_at``. It is complete if each of its shards has a page with status
    200 whose body is a JSON object; of several, the latest fetched counts, then the highest ``payload_id``. ``place``
    numbers the complete snapshots from 1, and ``next_at`` is the time of the next one.
    """
    usable = ok_status(F.col("http_status")) & F.json_object_keys("body").isNotNull()
    page = F.struct("fetched_at", "payload_id", "body")
    shards = pages.groupBy("taken_at", "shard").agg(F.max_by(F.when(usable, page), F.when(
        usable, F.struct("fetched_at", "payload_id"))).alias("page"))
    complete = shards.groupBy("taken_at").agg(F.bool_and(F.col("page").isNotNull()).alias("whole")).where("whole")
    order = Window.orderBy("taken_at")  # one row for each snapshot
    snapshots = complete.select("taken_at", F.row_number().over(order).alias("place"), F.lead("taken_at").over(order).alias("next_at"))
    return shards.join(snapshots, "taken_at").select("taken_at", "place", "next_at", F.lit(200).alias("http_status"), "page.*")


def directory_versions(pages: DataFrame, positions: Sequence[str] = SKILL_POSITIONS) -> DataFrame:
    """Every version of each directory player over complete snapshots, with the time in which it held.

    A version lasts as long as the snapshots in a row list the player with equal fields. ``valid_to`` is the time of
    the first snapshot after it, null while it still holds. A player who was removed has no open version.
    """
    entries = directory_entries(complete_snapshots(pages), positions, ("place", "taken_at", "next_at", "fetched_at", "payload_id"))
    fields = F.struct(*DIRECTORY_COLUMNS[1:])
    one = entries.groupBy("sleeper_id", "place").agg(F.max_by(F.struct("taken_at", "next_at", fields.alias("fields")), F.struct(
        "fetched_at", "payload_id")).alias("e")).select("sleeper_id", "place", "e.*")
    player = Window.partitionBy("sleeper_id").orderBy("place")  # at most one row for each snapshot
    follows = (F.lag("place").over(player) == F.col("place") - 1) & F.lag("fields").over(player).eqNullSafe(F.col("fields"))
    runs = one.withColumn("starts", (~F.coalesce(follows, F.lit(False))).cast("int"))
    runs = runs.withColumn("run", F.sum("starts").over(player))
    versions = runs.groupBy("sleeper_id", "run").agg(F.min("taken_at").alias("valid_from"), F.max_by("next_at", "place").alias(
        "valid_to"), F.any_value("fields").alias("fields"))
    return versions.select("sleeper_id", "valid_from", "valid_to", "fields.*")


def parse_stats_body(body: Column) -> Column:
    """Parse a stats object to ``map<string,double>``.

    Numbers and numeric text become doubles; JSON null, other text and nested
    values keep their key with a null value. Not an object gives null.
    """
    raw = F.from_json(body, STATS_BODY_SCHEMA)
    return F.transform_values(raw, lambda _k, v: decimal_number(v))


def latest_stats_per_key(requests: DataFrame, keys: Sequence[str] = ("sleeper_id", "season")) -> DataFrame:
    """One stats map per key from the newest usable response, else an empty map.

    A response is usable when its status is 200 and its body is a JSON object.
    """
    stats = parse_stats_body(F.col("body"))
    usable = ok_status(F.col("http_status")) & stats.isNotNull()
    ranked = requests.select(
        *keys,
        F.when(usable, stats).alias("stats"),
        F.struct(usable.alias("u"), F.col("requested_at"), F.col("request_id")).alias("rank"),
    )
    empty = F.create_map().cast("map<string,double>")
    return ranked.groupBy(*keys).agg(
        F.coalesce(F.max_by("stats", "rank"), empty).alias("stats")
    )


def read_long_records(pages: DataFrame) -> DataFrame:
    """College statistics pages to one long row per stat record.

    For each (year, category, page) only the newest usable page counts (status
    200 and a body that is a JSON array; newest by ``fetched_at``, then
    ``request_id``). ``playerId``/``player`` become ``cfb_player_id``/
    ``player_name``; a non-numeric ``stat`` (empty, '-', 'N/A') becomes 0.
    """
    usable = ok_status(F.col("http_status")) & F.json_array_length(F.col("body")).isNotNull()
    newest = (
        pages.where(usable)
        .groupBy("year", "category", "page")
        .agg(F.max_by("body", F.struct("fetched_at", "request_id")).alias("body"))
    )
    records = newest.select(
        "year", "category", F.explode(F.from_json("body", COLLEGE_RECORD_SCHEMA)).alias("r")
    )
    return records.select(
        F.col("year").cast("int").alias("year"),
        "category",
        F.col("r.playerId").alias("cfb_player_id"),
        F.col("r.player").alias("player_name"),
        F.col("r.team").alias("team"),
        F.col("r.conference").alias("conference"),
        F.col("r.statType").alias("stat_type"),
        F.coalesce(decimal_number(F.col("r.stat")), F.lit(0.0)).alias("stat"),
    )
