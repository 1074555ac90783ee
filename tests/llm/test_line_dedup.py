"""Repeated lines against a comparison of all pairs of lines."""

import random

from panelcast.llm import line_dedup


def _shingles(line):
    words = line.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def _slow(docs):
    lines = sorted(((i is not None, i or 0), n, line) for i, text in docs if text is not None
                   for n, line in enumerate(text.split("\n")) if line.split())
    removed = {}
    for at, (doc, n, line) in enumerate(lines):
        mine = _shingles(line)
        if any(len(mine & (s := _shingles(other))) >= 0.8 * len(mine | s) for _, _, other in lines[:at]):
            removed.setdefault(doc[1] if doc[0] else None, []).append(n)
    return removed


def _texts():
    rng = random.Random(8)
    say = lambda n: [f"w{rng.randrange(60)}" for _ in range(n)]
    base = [say(rng.randrange(1, 60)) for _ in range(25)]
    docs = []
    for i in range(40):
        lines = []
        for _ in range(rng.randrange(6)):
            words = list(rng.choice(base))
            if rng.random() < 0.6:
                words[rng.randrange(len(words))] = "new"
            lines.append(" ".join(words) if rng.random() < 0.9 else "")
        docs.append((i, "\n".join(lines)))
    return docs + [(50, None), (51, ""), (52, "Same words"), (53, "same  WORDS\n\nother"), (None, "other"),
                   (54, "long " * 30_000), (55, "é " * 12 + "\n" + "é " * 12)]


def test_matches_all_pairs_and_drops_the_lines(spark):
    docs = _texts()
    frame = spark.createDataFrame([(t, i, 7, 0) for i, t in docs], "text string, doc_id long, n_chars int, removed int")
    found = line_dedup.repeated_lines(frame)
    expected = _slow(docs)
    assert {r.doc_id: r.removed for r in found.collect()} == expected
    got = {r.doc_id: (r.text, r.n_chars, r.removed) for r in line_dedup.drop_lines(frame, found).collect()}
    for i, text in docs:
        if i not in expected:
            assert got[i] == (text, 7, 0)
            continue
        kept = "\n".join(x for n, x in enumerate(text.split("\n")) if n not in expected[i])
        assert got.get(i) == ((kept, len(kept), 0) if kept.strip() else None)


def test_names_a_match(spark, tmp_path):
    line = " ".join(f"w{i}" for i in range(60))
    near, far = line.replace("w59", "x"), line.replace("w30", "y")
    docs = [(1, "own words here"), (2, line), (3, f"{near}\nnew"), (4, far), (5, f"{line}\n{near}"), (6, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in line_dedup.find_repeated_lines(spark, str(tmp_path)).collect()}
    assert got[1] == got[2] == got[6] == (0, [], None)
    assert got[3] == got[4] == (1, [0], [2])
    assert got[5] == (2, [0, 1], [2, 2])


def test_common_passages_in_different_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "FREQUENT", 3)
    rng = random.Random(2)
    passage = " ".join(f"p{i}" for i in range(30))
    docs = [(i, " ".join(f"u{rng.randrange(10 ** 6)}" for _ in range(10 + i % 3 * 20)) + " " + passage) for i in range(40)]
    docs += [(100 + i, docs[i][1] + " end") for i in range(0, 40, 5)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(frame).collect()} == _slow(docs)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).collect() == []
