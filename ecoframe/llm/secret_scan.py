"""Find secrets in text and tell them from look-alikes with a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.llm.common import documents, stored
from ecoframe.sources.tables import read_input

#: Labelled findings that a forest is fitted on, about.
TRAINING_FINDINGS = 20_000
#: Documents in which a word must occur to count as a dictionary word.
DICTIONARY_DOCUMENTS = 3

_PART = "A-Za-z0-9+/_-"
_LONG = rf"(?<![{_PART}])(?=[{_PART}]*[0-9])[{_PART}]{{16,}}={{0,2}}"
# What is assigned to a name that speaks of a secret, whatever it consists of.
_NAMED = r"""(?<=[=:]\s{0,2}["']?)(?<=(?i:key|token|secret|passw|password|pass|pwd|credential|auth)["']?\s{0,2}[=:]\s{0,2}["']?)[^\s"'=:,;][^\s"',;]{3,}"""
CANDIDATE = f"{_NAMED}|{_LONG}"
_NEAR = 40  # characters looked at on each side of a candidate

FEATURES = ["length", "digits", "uppers", "hex", "changes", "distinct", "covered", "assigned", "quoted", "named_secret", "named_hash", "in_code", "in_tests"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Strings that may be secrets, one row each.

    These are all strings of 16 or more key characters with a digit, and whatever
    stands after ``password=``, ``"token": `` and the like, if it has four
    characters or more. Returns the id, ``path``, ``position`` (from 0), ``candidate`` and the
    text right ``before`` and ``after`` it. Null texts have none.
    """
    text = F.col(text_col)
    found, parts = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.split(text, CANDIDATE, -1)
    path = F.col(path_col).cast("string") if path_col else F.lit("")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(path, F.lit("")).alias("path"), found.alias("found"), parts.alias("parts"))
    at = F.aggregate(
        F.sequence(F.lit(0), F.col("at")), F.lit(0), lambda n, i: n + F.length(F.col("parts")[i]) + F.when(i > 0, F.length(F.col("found")[i - 1])).otherwise(0)
    )
    return rows.where(F.size("found") > 0).select("*", F.posexplode("found").alias("at", "candidate")).select(
        F.col("id").alias(id_col),
        "path",
        at.alias("position"),
        "candidate",
        F.right(F.col("parts")[F.col("at")], F.lit(_NEAR)).alias("before"),
        F.left(F.col("parts")[F.col("at") + 1], F.lit(_NEAR)).alias("after"),
    )


def dictionary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Words of 4 to 20 letters, in lower case, that occur in several documents."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"(?<![\p{L}0-9])\p{L}{4,20}(?![\p{L}0-9])"), F.lit(0)))
    return docs.select(F.explode(words).alias("word")).groupBy("word").count().where(F.col("count") >= DICTIONARY_DOCUMENTS).select("word")


def described(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the columns :data:`FEATURES` to candidates; ``words`` is the dictionary.

    Dictionary coverage is the share of a candidate's characters in runs of
    letters that are dictionary words. It is looked up once per distinct
    candidate, however often that occurs.
    """
    c = F.col("candidate")
    runs = F.regexp_extract_all(F.regexp_replace(c, "([a-z])([A-Z])", "$1 $2"), F.lit("[A-Za-z]{4,}"), F.lit(0))
    pieces = found.select("candidate").distinct().select("candidate", F.explode(runs).alias("run")).withColumn("word", F.lower("run"))
    covered = pieces.join(words.distinct(), "word").groupBy("candidate").agg(F.sum(F.length("run")).alias("letters"))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    changes = F.length(F.regexp_replace(kinds, r"(.)\1*", "x")) - 1

    def share(of: Column) -> Column:
        return of / F.length(c)

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast("double")

    near, path = F.lower("before"), F.lower("path")
    return found.join(covered, "candidate", "left").withColumns({
        "length": F.length(c).cast("double"),
        "digits": share(F.length(F.regexp_replace(c, "[^0-9]", ""))),
        "uppers": share(F.length(F.regexp_replace(c, "[^A-Z]", ""))),
        "hex": flag(c.rlike("^[0-9a-f]+$")),
        "changes": share(changes),
        "distinct": share(F.size(F.array_distinct(F.split(c, "")))),
        "covered": share(F.coalesce("letters", F.lit(0))),
        "assigned": flag(near.rlike("[=:]\\s*[\"']?$")),
        "quoted": flag(near.rlike("[\"']$") & F.col("after").rlike("^[\"']")),
        "named_secret": flag(near.rlike("key|token|secret|passw|pwd|credential|auth|bearer")),
        "named_hash": flag(near.rlike("commit|sha|md5|digest|checksum|uuid|revision|etag|hash")),
        "in_code": flag(path.rlike("\\.(env|py|js|ts|java|go|rb|php|ya?ml|json|toml|ini|conf|properties|tf|sh)$")),
        "in_tests": flag(path.rlike("test|example|sample|fixture|mock|docs?/")),
    }).drop("letters")


def train_forest(findings: DataFrame, label_col: str = "is_secret", seed: int = 7) -> PipelineModel:
    """Fit a random forest on described findings with a true/false label.

    At most about ``TRAINING_FINDINGS`` of them are used, chosen by hash; rows
    without a label are left out. Fails when no labelled finding is given.
    """
    rows = findings.where(F.col(label_col).isNotNull()).withColumn("label", F.col(label_col).cast("double"))
    share = min(1.0, TRAINING_FINDINGS / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("candidate", "before"), F.lit(1_000_000)) < share * 1_000_000).select("label", *FEATURES)
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed, featuresCol="features", labelCol="label", probabilityCol="votes")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(sample)


def judged(findings: DataFrame, forest: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """Add ``score``, the share of trees' votes for a secret, and ``is_secret`` to described findings."""
    scored = forest.transform(findings).withColumn("score", vector_to_array("votes")[1])
    return scored.withColumn("is_secret", F.col("score") >= threshold).drop("features", "votes", "rawPrediction", "prediction")


def labelled_findings(labelled: DataFrame, label_col: str = "is_secret") -> DataFrame:
    """Reviewed findings (``path``, ``line``, ``finding`` and the label) in the form of :func:`candidates`.

    Rows without a finding, or whose line does not hold it, are left out.
    """
    at = F.position(F.col("finding"), F.col("line"))
    rows = labelled.select(F.coalesce("path", F.lit("")).alias("path"), "line", F.col("finding").alias("candidate"), at.alias("at"), F.col(label_col).alias("is_secret"))
    return rows.where((F.col("at") > 0) & (F.length("candidate") > 0)).select(
        "is_secret",
        "path",
        (F.col("at") - 1).alias("position"),
        "candidate",
        F.right(F.left("line", F.col("at") - 1), F.lit(_NEAR)).alias("before"),
        F.left(F.substr(F.col("line"), F.col("at") + F.length("candidate")), F.lit(_NEAR)).alias("after"),
    )


def find_secrets(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every candidate of ``docs`` with the verdict of a forest trained on ``labelled``.

    ``labelled`` has findings that reviewers judged: the ``path`` of the file, the
    whole ``line``, the ``finding`` in it and ``is_secret``. Candidates are described
    against the dictionary of ``docs``, which is written to shared storage once, as
    are the candidates. A null path counts as ''. Columns: those of
    :func:`candidates` and :func:`judged`.
    """
    words = stored(dictionary(docs, text_col), "dictionary")
    findings = stored(described(labelled_findings(labelled), words), "findings")
    found = stored(candidates(docs, id_col, text_col, path_col), "candidates")
    return judged(described(found, words), train_forest(findings))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate of the documents with the forest's verdict; the candidates themselves are hashed."""
    found = find_secrets(documents(spark, root), read_input(spark, root, "secret_findings"), path_col="source")
    return found.select("doc_id", "position", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("candidate_sha256"), "score", "is_secret")
