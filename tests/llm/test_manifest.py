"""Manifest proofs against trees built in plain Python."""

from hashlib import sha256

from panelcast.llm import manifest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*fields):
    return _hash(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def _tree(nodes):
    """The root, and the steps from each node to it."""
    steps, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    steps[leaf].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [_hash(*nodes[run[0]:run[-1] + 1]) for run in runs]
    return nodes[0], steps


def _slow(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(((r[0] is not None, r[0] or 0, _leaf(*r[:5])), r) for r in rows if r[1] == source)
        trees.append((own, *_tree([key[2] for key, _ in own])))
    root, above = _tree([t[1] for t in trees])
    for (own, subroot, steps), upper in zip(trees, above):
        for (key, row), path in zip(own, steps):
            folded = _leaf(*row[:4], row[5])
            for left, right in path + upper:
                folded = _hash(left, folded, right)
            yield row[0], key[2], subroot, root, path + upper, folded, folded == root


def _check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, copy string, size int")
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps], r.folded_root, r.verified)
           for r in manifest.check_copy(docs, "copy").collect()]
    order = lambda r: (str(r[0]), r[1], r[5])
    assert sorted(got, key=order) == sorted(_slow(rows), key=order)


def test_matches_trees_in_python(spark):
    sizes = {"hot": 4_400, "b": 257, "é": 256, None: 17, "": 16, "one": 1, **{f"s{i:02}": 2 for i in range(20)}}
    rows, at = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            at += 1
            text = None if at % 50 == 0 else "A text é " * (at % 4)
            rows.append((at * 7919 % 100_003, source, "en" if at % 3 else None, at if at % 5 else None, text,
                         text.lower() if text and at % 6 == 0 else text, 1))
    _check(spark, rows)


def test_few_and_repeated_rows(spark):
    row = (None, None, None, None, None, None, 1)
    _check(spark, [row])
    _check(spark, [row] * 3 + [(1, "a", "en", 5, "long " * 50_000, "Long", 1)])
    empty = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")
    assert manifest.check_copy(empty, "text").collect() == []
