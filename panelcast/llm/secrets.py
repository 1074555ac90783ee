"""Secret scans: find long tokens in texts, and tell secrets from look-alikes with a random forest.

Every long run of letters, digits and a few signs is a candidate, and so is a shorter value
that the text calls a password, token or key. The forest learns from
labelled findings which candidates are secrets: from their length, how often letters,
digits and cases alternate, how much of them known words cover, the path of the text,
and the words beside them. All of it is Spark expressions and pyspark.ml stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 16
RUN = r"[A-Za-z0-9+/_\-]"
#: Signs of padding belong to a run, unless another value follows them.
LONG_VALUE = rf"{RUN}{{{LEAST_LENGTH},}}+(?:={{1,2}}(?![\"']?[A-Za-z0-9+/_\-=]))?"
SECRET_NAMES = r"(?i:passw|passphrase|pwd|token|secret|credential|(?:api|access|private).?key)"
#: A shorter value has at least four characters and stands behind such a name and a sign.
NAMED_VALUE = (rf"(?<=[:=\"'])(?<={SECRET_NAMES}[\w\-]{{0,20}}[\"'\]]{{0,2}}[:=]{{1,2}}>?[\"']?)"
               r"[^\s\"'&,;<>]{4,}(?<![.:)\]}])")
#: What stands before a value in its word, and the value; each match starts where the last one ended.
NEXT_VALUE = rf"(?s)\G(.*?)({NAMED_VALUE}|{LONG_VALUE})"
ENDS_IN_NAME = rf"{SECRET_NAMES}[\w\-]{{0,20}}[\"'\]]{{0,2}}[:=]{{0,2}}>?[\"']?$"
#: Common parts of names, which make a candidate a plain identifier rather than a secret.
KNOWN_WORDS = (
    "access", "account", "action", "application", "article", "build", "button", "class", "client", "config", "content",
    "control", "create", "data", "date", "default", "error", "event", "example", "field", "file", "filter", "form",
    "function", "group", "handler", "header", "image", "index", "item", "key", "line", "link", "list", "load", "local",
    "manager", "message", "method", "model", "module", "name", "number", "object", "order", "page", "parse", "path",
    "process", "product", "query", "record", "report", "request", "response", "result", "search", "select", "server",
    "service", "session", "source", "status", "string", "style", "system", "table", "task", "test", "text", "time",
    "title", "type", "update", "user", "value", "version", "view", "word",
)
#: Labelled findings that the forest is fitted on (the expected number of a random sample).
SAMPLE_ROWS = 50_000
TREES, DEPTH, WORD_FEATURES = 30, 8, 256
NUMBERS = ("length", "changes", "digits", "upper", "covered", "distinct")


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """(doc_id, path, place, part, before, name, value, after) for each candidate in ``docs`` (doc_id, text, path_col).

    ``place`` is the number of the word that holds ``value``, and ``part`` the value's number among those of the word.
    ``name`` is what stands between the last value and this one in the word, with the last value if only signs do.
    ``before`` and ``after`` are the words beside it. A null text has none.
    """
    words = docs.select("doc_id", F.col(path_col).cast("string").alias("path"), F.split("text", r"\s+").alias("words"),
                        F.col("text").rlike(SECRET_NAMES).alias("names"))
    rows = words.select("doc_id", "path", "words", "names", F.posexplode("words").alias("place", "word"))
    beside = lambda step: F.coalesce(F.when(F.col("place") + step >= 0, F.get("words", F.col("place") + step)), F.lit(""))
    earlier = F.when(beside(-1).rlike(r"^(?:[=:]+>?|is|was)$"), beside(-2)).otherwise(beside(-1))
    rows = rows.where((F.length("word") >= LEAST_LENGTH) | F.col("names")).select(
        "doc_id", "path", "place", "word", earlier.alias("before"), beside(1).alias("after"),
        (F.col("names") & earlier.rlike(ENDS_IN_NAME)).alias("named"))
    rows = rows.where((F.length("word") >= LEAST_LENGTH) | F.col("named") | F.col("word").rlike("[:=]"))
    # A name in the word before counts like one in the word itself.
    lead = F.when(F.col("named"), F.lit("token=")).otherwise(F.lit(""))
    rows = rows.withColumn("word", F.concat(lead, "word"))
    parts = lambda group: F.regexp_extract_all("word", F.lit(NEXT_VALUE), F.lit(group))
    rows = rows.select("doc_id", "path", "place", "before", "after", "named", parts(1).alias("names"), parts(2).alias("values"))
    rows = rows.select("*", F.posexplode("values").alias("part", "value"))
    between = F.get("names", F.col("part"))
    name = (F.when((F.col("part") == 0) & F.col("named"), F.substr(between, F.lit(len("token=") + 1)))
            .when((F.col("part") > 0) & between.rlike(r"^[\"'\]]*[:=]+>?[\"']*$"),
                  F.concat(F.get("values", F.col("part") - 1), between))
            .otherwise(between))
    return rows.select("doc_id", "path", "place", "part", "before", name.alias("name"), "value", "after")


def _features(candidates: DataFrame) -> DataFrame:
    value, length = F.col("value"), F.length("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    changes = count(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])")
    unknown = F.regexp_replace(F.lower(value), "|".join(sorted(KNOWN_WORDS, key=len, reverse=True)), "")
    last_name = F.regexp_extract("name", r"([\p{L}\p{N}_\-]+)[^\p{L}\p{N}]*$", 1)
    word = lambda kind, c: F.concat(F.lit(kind), F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}]+", ""))
    return candidates.withColumns({
        "length": length.cast("double"), "changes": changes / length, "digits": count("[0-9]") / length,
        "upper": count("[A-Z]") / length, "covered": 1 - F.length(unknown) / length,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "w_path": word("path ", F.col("path")), "w_before": word("before ", F.col("before")),
        "w_name": word("name ", last_name), "w_after": word("after ", F.col("after"))})


def learn_filter(findings: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> PipelineModel | None:
    """Fit on ``findings``: the columns of ``find_candidates`` and ``secret``, 1 for real ones and 0 for look-alikes.

    Findings without a label are not used. Unless both labels occur there is nothing to learn, and the result is None.
    """
    findings = findings.where(F.col("secret").isNotNull())
    sizes = {r["secret"]: r["count"] for r in findings.groupBy("secret").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.pmod(F.xxhash64("doc_id", "place", "part", "value"), F.lit(1_000_000)) / 1_000_000
    sample = findings.where(share < sample_rows / sum(sizes.values()))
    stages = [
        FeatureHasher(inputCols=["w_path", "w_before", "w_name", "w_after"], outputCol="words", numFeatures=WORD_FEATURES),
        VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"),
        RandomForestClassifier(labelCol="secret", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.3", seed=seed),
    ]
    return Pipeline(stages=stages).fit(_features(sample).withColumn("secret", F.col("secret").cast("double")))


def judge(found: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Candidates with ``score``, the chance that each is a secret, and ``secret`` (score of at least 0.5); null without a model."""
    if model is None:
        return found.select("*", F.lit(None).cast("double").alias("score"), F.lit(None).cast("boolean").alias("secret"))
    scored = model.transform(_features(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*found.columns, "score", (F.col("score") >= 0.5).alias("secret"))


def scan(docs: DataFrame, model: PipelineModel | None, path_col: str = "source") -> DataFrame:
    """Every candidate in ``docs``, judged."""
    return judge(find_candidates(docs, path_col), model)


def is_assigned(name: Column, before: Column) -> Column:
    """Whether the name before a candidate, or else the word before it, says that it is a password, token or key."""
    return F.when(name.rlike(r"[\p{L}\p{N}]"), name.rlike(ENDS_IN_NAME)).otherwise(before.rlike(ENDS_IN_NAME))
