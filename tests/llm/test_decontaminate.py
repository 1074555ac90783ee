"""Benchmark matches against SQL and a direct search on odd rows."""

import random
import re

import duckdb

from panelcast.llm import decontaminate


def test_matches_sql_over_the_documents(spark, sf001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    got = decontaminate.find_contamination(spark, sf001).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    expected = con.execute(decontaminate.CONTAMINATION_SQL).fetchall()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert any(r.contaminated for r in got)


def _slow(docs, items):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for doc_id, text in docs:
        words, hit, found = cut(text), set(), set()
        for item_id, item in items:
            item = cut(item)
            n = min(len(item), 10)
            for i in range(len(item) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j:j + n] == item[i:i + n]:
                        hit |= set(range(j, j + n))
                        found.add(item_id)
        out.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


def test_common_words_short_items_and_odd_rows(spark):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choices(["a", "b", "The"], k=n))
    items = [(1, say(12)), (2, "b a"), (3, "!"), (4, None), (10, "Élan the a"), (11, "nowhere a"), (1, "b a"), (12, "zz")]
    docs = [(i, say(rng.randrange(60))) for i in range(30)]
    docs += [(40, items[0][1] + " x " + items[0][1].upper()), (41, None), (42, "  --"), (42, "élan the a"),
             (43, "Élan, THE:a b"), (None, "zz b a"), (44, "zz " * 5_000), (45, "a" * 100_000), (42, "  --"), (2, "b a")]
    docs.append(docs[5])
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, place int")
    got = decontaminate.contamination(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    key = lambda r: str(r)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=key) == sorted(_slow(docs, items), key=key)


def test_near_matches_tell_how_far_the_rare_words_moved(spark, tmp_path):
    docs = spark.createDataFrame([(1, "x rare1 b c rare2 y"), (2, "rare1 b new c rare2"), (3, "rare1 b n e w s c rare2"), (4, "b c")],
                                 "doc_id long, text string")
    filler = spark.createDataFrame([(9, "b c " * 9)], "doc_id long, text string")
    windows = decontaminate.item_windows(spark.createDataFrame([(1, "rare1 b c rare2")], "item_id long, text string"))
    index = decontaminate.build_index(docs.union(filler), windows, str(tmp_path / "index"))
    found = decontaminate.find_phrases(index, windows, str(tmp_path), slack=2).collect()
    assert sorted((r.doc_id, abs(r["shift"])) for r in found) == [(1, 0), (2, 1)]


def _slow_near(words, phrase, slack):
    """Starts and shifts of near matches of ``phrase`` in ``words``, by trying every start."""
    pairs, terms = list(zip(words, [*words[1:], ""])), list(zip(phrase, phrase[1:]))
    if any(pairs[i:i + len(terms)] == terms for i in range(len(pairs))) or len(terms) < 2:
        return []
    needed, out = max(len(terms) - slack, len(terms) // 2 + 1), []
    for start in range(-len(phrase), len(words)):
        late = [min((d for d in range(slack + 1) if 0 <= start + i + d < len(pairs) and pairs[start + i + d] == t), default=None)
                for i, t in enumerate(terms)]
        late = [d for d in late if d is not None]
        if len(late) >= needed and min(late) == 0:
            out.append((start, max(late)))
    return out


def test_near_matches_equal_a_search_of_every_start(spark, tmp_path):
    rng = random.Random(5)
    say = lambda n: rng.choices("abcdefgh", k=n)
    items = [(i, say(n)) for i, n in enumerate([10, 10, 12, 6, 3, 2, 1])] + [(9, list("abcdefghab"))]
    docs = [(i, say(80)) for i in range(10)]
    for i, (_, item) in enumerate(items):
        edited = [[*item[:4], "new", *item[4:]], [*item[:4], "two", "new", *item[4:]], item[:3] + item[4:], [*item[:5], "zz", *item[6:]], item[2:], item]
        docs += [(100 + 10 * i + k, say(5) + e + say(5)) for k, e in enumerate(edited)]
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{name} long, text string")
    windows = decontaminate.item_windows(frame(items, "item_id"))
    index = decontaminate.build_index(frame(docs, "doc_id"), windows, str(tmp_path / "index"))
    got = decontaminate.find_phrases(index, windows, str(tmp_path), slack=2).where("not exact").collect()
    phrases = {r.phrase_no: r.phrase for r in windows.collect()}
    expected = [(d, no, *hit) for d, words in docs for no, phrase in phrases.items() for hit in _slow_near(words, phrase, 2)]
    assert sorted((r.doc_id, r.phrase_no, r.start, r["shift"]) for r in got) == sorted(expected)
    assert len({d for d, *_ in expected if d >= 100}) > 15


def test_an_edited_passage_is_near_although_its_broken_pair_is_nowhere_else(spark):
    item = "the quick brown fox jumps over one lazy dog today"
    docs = spark.createDataFrame([(1, item), (2, item.replace("fox", "fox often")), (3, "a quick dog"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item.replace("jumps", "leaps")), (8, item)], "item_id long, text string")
    got = decontaminate.contamination(docs.where("doc_id > 1"), items, slack=2).collect()
    assert {r.doc_id: (r.n_hit, r.item_ids, r.near_ids) for r in got} == {2: (0, [], ["7", "8"]), 3: (0, [], []), 4: (0, [], [])}
    both = decontaminate.contamination(docs, items, slack=2).where("doc_id = 1").first()
    assert (both.n_hit, both.item_ids, both.near_ids) == (10, ["8"], ["7"])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert decontaminate.contamination(docs.limit(0), items).collect() == []
    assert [r.n_hit for r in decontaminate.contamination(docs, items.limit(0)).collect()] == [0]
