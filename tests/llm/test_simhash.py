"""SimHash groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from panelcast.llm import simhash


def _slow_fingerprint(text, k=3):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _slow_components(prints, ids, max_bits):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    least = {}
    for i in range(len(prints)):
        r = find(i)
        if ids[i] is not None:
            least[r] = min(least.get(r, ids[i]), ids[i])
    return [least.get(find(i)) for i in range(len(prints))]


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "a b c", "É é\x85x A B c d", "x " * 3000,
                                  "the quick brown fox jumps over the lazy dog"])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint(text) == _slow_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    base = [[f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 150))] for _ in range(60)]
    texts = [None, "", "  ", "Solo", "solo"]
    for words in base:
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = [(i * 3 % 1000, t, i) for i, t in enumerate(texts)] + [(None, texts[7], -1), (3, texts[9], -2)]
    rows.append(rows[10])
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    got = simhash.near_duplicate_groups(docs, group_limit=4).collect()
    prints = [_slow_fingerprint(t) for _, t, _ in rows]
    expected = _slow_components(prints, [r[0] for r in rows], 3)
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(((r.doc_id, r.print % 2**64, r.component_id) for r in got), key=key) == sorted(
        zip((r[0] for r in rows), prints, expected), key=key)


def test_trie_walk_links_all_close_fingerprints(monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(simhash, "PAIR_BLOCK", 50)
    groups = []
    for _ in range(6):
        centre = [rng.getrandbits(64) for _ in range(3)]
        groups.append(sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1)
                              for c in centre for _ in range(25)}))
    values = np.array([v for g in groups for v in g], np.uint64)
    ends = np.cumsum([len(g) for g in groups])
    root = simhash.trie_links(values, ends - [len(g) for g in groups], ends, 3)
    at = 0
    for g in groups:
        assert (root[at:at + len(g)] - at).tolist() == _slow_components(g, range(len(g)), 3)
        at += len(g)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).collect() == []
