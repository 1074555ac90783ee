"""Benchmark decontamination with a positional inverted index.

The index has a posting (document, position) for each pair of neighbouring words in the
documents that also stands in a benchmark. Pairs keep the lists of common words short.
Items are cut into windows of consecutive words. A window is searched from its rarest
terms on: the postings of each, moved back by the term's place in the window, must name
the same start. What is left after the two rarest terms is compared at all places.

A passage that was edited keeps most of its terms, a few words off their places. Such near
matches are found from the rarest terms too: so many of them that two must be left.

All of it is joins and aggregates over the posting table; no text is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import fold_ascii_case, read_table, stored, text_key
from panelcast.session import new_run_dir

WINDOW_WORDS = 10
#: By how many words the parts of a near match may have moved, and how many of its terms may be missing.
SLACK = 2
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands after the last word of every document, so that its position tells the number of words.
TEXT_END = ""

CONTAMINATION_SQL = r"""
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM benchmark
), item_windows AS (
    SELECT item_id, array_to_string(w[i:i + 9], ' ') AS phrase, least(len(w), 10) AS n
    FROM (SELECT item_id, w, unnest(range(1, greatest(len(w) - 9, 1) + 1)) AS i FROM item_words WHERE len(w) > 0)
), doc_windows AS (
    SELECT doc_id, i, n, array_to_string(w[i:i + n - 1], ' ') AS phrase
    FROM (SELECT doc_id, w, n, unnest(range(1, len(w) - n + 2)) AS i
          FROM doc_words, (SELECT DISTINCT n FROM item_windows) WHERE len(w) >= n)
), hits AS (SELECT doc_id, i, n, item_id FROM doc_windows JOIN item_windows USING (phrase, n)
), places AS (SELECT doc_id, count(DISTINCT p) AS n_hit FROM (SELECT doc_id, unnest(range(i, i + n)) AS p FROM hits) GROUP BY 1
), items AS (
    SELECT doc_id, count(*) AS n_items, string_agg(item_id, ',' ORDER BY item_id) AS ids
    FROM (SELECT DISTINCT doc_id, item_id::VARCHAR AS item_id FROM hits) GROUP BY 1
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM doc_words LEFT JOIN places USING (doc_id) LEFT JOIN items USING (doc_id)
"""


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and all other characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(fold_ascii_case(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, phrase_no, phrase) for every run of ``window_words`` words; a shorter item is one phrase, no words give none."""
    rows = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    return rows.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at")).select(
        "item_id", F.slice("words", F.col("at") + 1, window_words).alias("phrase")).distinct().select(
        "item_id", F.xxhash64("phrase").alias("phrase_no"), "phrase")


def phrase_terms(phrase: str = "phrase") -> Column:
    """The index terms of a phrase in order: its pairs of neighbouring words, or its only word with a null."""
    words = F.col(phrase)
    pairs = F.arrays_zip(F.slice(words, 1, F.size(words) - 1).alias("word"),
                         F.slice(words, 2, F.size(words)).alias("next"))
    alone = F.array(F.struct(words[0].alias("word"), F.lit(None).cast("string").alias("next")))
    return F.when(F.size(words) > 1, F.transform(pairs, lambda t: F.struct(
        t["word"].alias("word"), t["next"].alias("next")))).otherwise(alone)


def term_code(word: Column, following: Column) -> Column:
    return F.xxhash64(word, following)


def build_index(docs: DataFrame, windows: DataFrame, path: str) -> DataFrame:
    """Store the postings (term, doc_id, text_key, place) of all terms of ``windows`` (phrase) in ``docs``.

    ``term`` is a hash of the words; the words themselves are compared too. Every
    document also has one posting of ``TEXT_END`` behind its last word.
    """
    terms = windows.select(F.explode(phrase_terms()).alias("t")).select("t.word", "t.next").union(
        docs.sparkSession.range(1).select(F.lit(TEXT_END), F.lit(TEXT_END))).distinct()
    terms = stored(terms.withColumn("term", term_code(F.col("word"), F.col("next"))), f"{path}-terms")
    words = F.concat(words_of(F.col("text")), F.array(F.lit(TEXT_END)))
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words.alias("words"))
    places = texts.select("doc_id", "text_key", "words", F.posexplode("words").alias("place", "here"))
    after = F.coalesce(F.get("words", F.col("place") + 1), F.lit(TEXT_END))
    pairs = places.select("doc_id", "text_key", "place", "here", after.alias("after"))

    def matches(found: DataFrame) -> DataFrame:
        return found.withColumn("term", term_code(F.col("here"), F.col("after"))).join(terms, "term").where(
            (F.col("here") == F.col("word")) & F.col("after").eqNullSafe(F.col("next"))).select(
            "term", "doc_id", "text_key", "place")

    index = matches(pairs)
    if not terms.where(F.col("next").isNull()).isEmpty():  # items of a single word
        index = index.unionByName(matches(pairs.withColumn("after", F.lit(None).cast("string"))))
    return stored(index, path)


def ranked_terms(index: DataFrame, windows: DataFrame) -> DataFrame:
    """(phrase_no, size, rare): the terms of each phrase as (postings, offset, term), rarest first; absent ones have 0 postings."""
    often = index.groupBy("term").agg(F.count("*").alias("postings"))
    phrases = windows.select("phrase_no", _term_codes().alias("terms")).distinct()
    return phrases.select("phrase_no", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term")).join(
        often, "term", "left").groupBy("phrase_no", "size").agg(F.sort_array(F.collect_list(F.struct(
            F.coalesce("postings", F.lit(0)).alias("postings"), "offset", "term"))).alias("rare"))


def _term_codes() -> Column:
    return F.transform(phrase_terms(), lambda t: term_code(t["word"], t["next"]))


def _agreeing(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted`` (doc, text_key, place, term, ...) whose term stands at that place of the document."""
    return index.distinct().join(wanted, ["text_key", "place", "term"]).where(F.col("doc_id").eqNullSafe(F.col("doc")))


def find_phrases(index: DataFrame, windows: DataFrame, run_dir: str, slack: int = 0) -> DataFrame:
    """Where the phrases of ``windows`` (phrase_no, phrase) occur in the indexed documents.

    Returns (doc_id, text_key, phrase_no, start, shift, exact). Exact occurrences have shift 0.
    With ``slack`` above 0, near matches come too (see ``near_phrases``).
    """
    ranked = stored(ranked_terms(index, windows), f"{run_dir}/ranked")
    seeds = stored(ranked.where(F.col("rare")[0]["postings"] > 0).select(  # else no document has some term of it
        "phrase_no", F.col("rare")[0].alias("first"), F.get("rare", F.lit(1)).alias("second")), f"{run_dir}/seeds")

    def starts(which: str) -> DataFrame:
        wanted = seeds.where(F.col(which).isNotNull()).select(
            "phrase_no", F.col(which)["term"].alias("term"), F.col(which)["offset"].alias("offset"))
        return index.join(wanted, "term").select(
            "doc_id", "text_key", "phrase_no", (F.col("place") - F.col("offset")).alias("start")).where(
            F.col("start") >= 0)

    key = ["text_key", "phrase_no"]
    first, second = starts("first"), starts("second").select(*key, "start", F.col("doc_id").alias("doc"))
    single = first.join(seeds.where(F.col("second").isNull()).select("phrase_no"), "phrase_no", "left_semi")
    met = first.join(second, [*key, "start"]).where(F.col("doc_id").eqNullSafe(F.col("doc"))).select("doc_id", *key, "start")
    found = stored(met.unionByName(single.select("doc_id", *key, "start")).distinct(), f"{run_dir}/candidates")

    places = found.join(ranked, "phrase_no").select(
        F.col("doc_id").alias("doc"), *key, "start", "size", F.inline("rare")).withColumn("place", F.col("start") + F.col("offset"))
    exact = (_agreeing(index, places).groupBy("doc_id", *key, "start", "size").count().where(F.col("count") == F.col("size"))
             .select("doc_id", *key, "start", F.lit(0).alias("shift"), F.lit(True).alias("exact")))
    if not slack:
        return exact
    exact = stored(exact, f"{run_dir}/exact")
    return exact.unionByName(near_phrases(index, ranked, exact, run_dir, slack))


def near_phrases(index: DataFrame, ranked: DataFrame, exact: DataFrame, run_dir: str, slack: int) -> DataFrame:
    """Near matches of phrases in documents that don't hold them exactly, with the columns of ``find_phrases``.

    All but ``slack`` of the phrase's terms must be there, and more than half of them, each at
    its place in the phrase or up to ``slack`` words later, counted from ``start``. ``shift`` is
    how much later the last of them is. So a passage is found with a word or two put in, left out
    or replaced. Phrases of fewer than three words have no near matches.
    """
    needed = F.greatest(F.col("size") - slack, F.floor(F.col("size") / 2).cast("int") + 1)
    wanted = ranked.where("size > 1").withColumn("needed", needed)
    # Of this many terms, two are left in every match, however many of them occur nowhere.
    seeds = wanted.select("phrase_no", F.inline(F.slice("rare", F.lit(1), F.col("size") - F.col("needed") + 2))).where("postings > 0")
    starts = index.join(seeds.select("phrase_no", "term", "offset"), "term").select(
        "doc_id", "text_key", "phrase_no", "offset", (F.col("place") - F.col("offset")).alias("start"))
    key = ["doc_id", "text_key", "phrase_no"]
    close = Window.partitionBy(*key).orderBy("start").rangeBetween(-slack, 0)  # at most the words of one document
    met = starts.select(*key, "start", (F.min("offset").over(close) != F.max("offset").over(close)).alias("met")).where("met")
    begins = met.select(*key, F.explode(F.sequence(F.col("start") - slack, F.col("start"))).alias("start")).distinct()
    known = exact.select(F.col("doc_id").alias("doc"), "text_key", "phrase_no").distinct()
    begins = begins.join(known, (begins["text_key"] == known["text_key"]) & (begins["phrase_no"] == known["phrase_no"])
                         & begins["doc_id"].eqNullSafe(known["doc"]), "left_anti")
    begins = stored(begins, f"{run_dir}/near")
    places = begins.join(wanted, "phrase_no").select(
        F.col("doc_id").alias("doc"), "text_key", "phrase_no", "start", "needed", F.inline("rare")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(slack))).alias("late")).withColumn(
        "place", F.col("start") + F.col("offset") + F.col("late"))
    terms = _agreeing(index, places).groupBy(*key, "start", "needed", "offset").agg(F.min("late").alias("late"))
    return terms.groupBy(*key, "start", "needed").agg(
        F.count("*").alias("n"), F.min("late").alias("least"), F.max("late").alias("shift")).where(
        (F.col("n") >= F.col("needed")) & (F.col("least") == 0)).select(*key, "start", "shift", F.lit(False).alias("exact"))


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Per document: doc_id, text_key, n_words, n_hit, item_ids, near_ids, over matches of the items' windows.

    ``n_hit`` counts the words inside any exact match, ``item_ids`` lists the exactly matched items as
    sorted text. ``near_ids`` lists those that only match nearly; it is empty unless ``slack`` is above 0. A null text has no words, and repeated rows give repeated results.
    Repeated items count once; null item ids are matched but not listed.
    """
    run_dir = new_run_dir(docs.sparkSession, "decontaminate")
    windows = stored(item_windows(items, window_words), f"{run_dir}/windows")
    index = build_index(docs, windows, f"{run_dir}/index")
    found = stored(find_phrases(index, windows, run_dir, slack), f"{run_dir}/matches")
    key = ["doc_id", "text_key"]
    sizes = windows.select("phrase_no", F.size("phrase").alias("size")).distinct()
    hits = (found.join(sizes, "phrase_no").select(*key, F.explode(F.when(F.col("exact"), F.sequence(
        "start", F.col("start") + F.col("size") - 1)).otherwise(F.array(F.lit(None)))).alias("place"))
            .distinct().groupBy(*key).agg(F.count("place").alias("n_hit")))
    item = F.col("item_id").cast("string")
    listed = found.join(windows, "phrase_no").groupBy(*key).agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), item))).alias("item_ids"),
        F.sort_array(F.collect_set(F.when(~F.col("exact"), item))).alias("near_ids"))
    lengths = index.where(F.col("term") == term_code(F.lit(TEXT_END), F.lit(TEXT_END))).select(*key, F.col("place").alias("n_words"))
    summary = stored(hits.alias("h").join(listed.alias("l"), (F.col("h.text_key") == F.col("l.text_key"))
                                          & F.col("h.doc_id").eqNullSafe(F.col("l.doc_id")))
                     .select("h.*", "item_ids", F.array_except("near_ids", "item_ids").alias("near_ids")), f"{run_dir}/summary")
    return (lengths.alias("d").join(summary.alias("s"), (F.col("d.text_key") == F.col("s.text_key"))
                                    & F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")), "left")
            .select("d.*", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("item_ids", "near_ids")]))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, in which items, and how many more it holds with small edits."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), slack=SLACK)
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_ids").cast("long").alias("n_near_items"))
