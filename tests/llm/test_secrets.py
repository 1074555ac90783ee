"""Secret scans on made-up texts: no value in here is a real credential."""

import hashlib

from pyspark.sql import functions as F

from panelcast.llm import secrets


def _text(i):
    value = hashlib.sha1(str(i).encode()).hexdigest()
    return [(f'then password={value[:18]} was', 1), (f'set token = "{value}" now', 1), (f"see commit {value} there", 0),
            (f"call defaultMessageHandler{'List' * (i % 3)} first", 0)][i % 4]


def test_held_out_findings_and_odd_rows(spark):
    rows = [(i, *_text(i), "src") for i in range(800)]
    schema = "doc_id long, text string, secret int, source string"
    labelled = spark.createDataFrame(rows[:600], schema)
    found = secrets.find_candidates(labelled)
    assert found.count() == 600
    model = secrets.learn_filter(found.join(labelled.select("doc_id", "secret"), "doc_id"))
    odd = [(900, None, 0, None), (901, "", 0, ""), (902, "short words only", 0, "x"), (903, "a" * 100_000, 0, "x"),
           (None, rows[0][1], 1, "src"), rows[601], rows[601]]
    got = secrets.scan(spark.createDataFrame(rows[600:] + odd, schema), model).collect()
    assert len(got) == 200 + 4 and {r.doc_id for r in got} >= {None, 903}
    tested = [r.secret == bool(rows[r.doc_id][2]) for r in got if r.doc_id is not None and r.doc_id < 800]
    assert sum(tested) / len(tested) > 0.95
    assert secrets.scan(labelled.limit(0), model).collect() == []


def test_parts_of_a_candidate(spark):
    docs = spark.createDataFrame([(1, 'the token = "abcdef0123456789", ok', "p")], "doc_id long, text string, source string")
    row = secrets.find_candidates(docs).first()
    assert (row.path, row.place, row.before, row["name"], row.value, row.after) == ("p", 3, "token", '"', "abcdef0123456789", "ok")


def test_every_value_of_a_word_and_short_named_ones(spark):
    key, other = hashlib.sha1(b"a").hexdigest(), hashlib.sha1(b"b").hexdigest()
    texts = {  # made-up values
        f'{{"token":"{key}","user":"x","commit":"{other}"}}': [key, other],
        f"see https://host.example/?access_token={key}&expires=3600 now": [key],
        f"7,{key},{other},x": [key, other],
        f"my_client_secret_for_tests={key}": ["my_client_secret_for_tests", key],
        'then password=hunter2! and {"password": "pa$$w0rd"} or': ["hunter2!", "pa$$w0rd"],
        "the password is hunter2, or so": ["hunter2"],
        "QWxhZGRpbjpvcGVuIHNlc2FtZQ== user=bob a:b": ["QWxhZGRpbjpvcGVuIHNlc2FtZQ=="],
        "=" * 50_000 + "ab." * 50_000: [],
    }
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = secrets.find_candidates(docs).orderBy("doc_id", "place", "part").collect()
    assert [[r.value for r in rows if r.doc_id == i] for i in range(len(texts))] == list(texts.values())
    named = secrets.find_candidates(docs).where(secrets.is_assigned(F.col("name"), F.col("before"))).collect()
    assert sorted(r.doc_id for r in named) == [0, 1, 3, 4, 4, 5]
