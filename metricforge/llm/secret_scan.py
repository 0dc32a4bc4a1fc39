"""Secret scans: candidates by shape, false positives removed by a random forest.

Every long run of key-like characters is a candidate, and so is any shorter value
that a name such as password is given. A random forest, trained
on labelled findings, tells keys and passwords from long words, numbers and
other identifiers by a candidate's length and character transitions, how much of
it common words cover, the path it stands in and the words next to it. Secrets
themselves never appear in a result, only their hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The names and signs before a value that is given to a password or key.
GIVEN = ("(?i:passw(?:or)?d|passphrase|pwd|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credentials?)"
         "[\"']?\\s{0,3}[=:]{1,2}\\s{0,3}[\"']?")
#: A candidate: 16 or more characters of keys, tokens and encoded bytes, or a given
#: value of four or more. The short look behind spares most places the long one.
CANDIDATE = ("[A-Za-z0-9+/_-]{16,}={0,2}"
             f"|(?<=[=:\"'\\s])(?<=[=:]\\s{{0,3}}[\"']?)(?<={GIVEN})[^\\s\"'<>]{{3,}}[^\\s\"'<>.,;:)]")
#: Characters of text kept on either side of a candidate.
NEAR = 40
#: Most labelled findings that the forest is trained on.
MAX_LABELLED = 20_000
#: Fragments of common words; keys hardly contain them.
FRAGMENTS = ("the", "and", "ing", "ion", "ent", "tion", "ment", "that", "with", "was", "for", "her", "ere", "ous", "able",
             "ich", "ein", "und", "der", "die", "sch", "ung", "keit", "heit", "que", "les", "des", "eau", "eux", "oir",
             "los", "las", "ado", "mente", "cion", "para", "test", "example", "sample", "data", "name", "http", "html")
#: Words before a secret, and in paths that hold examples.
NAMES = "(?i)(pass(word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer)"
EXAMPLES = "(?i)(test|example|sample|mock|fixture|doc)"


def find_candidates(docs: DataFrame, path: str | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``place`` (number of the candidate in its text), ``path``,
    ``candidate`` and the text ``before`` and ``after`` it."""
    body = F.col("text")
    chosen = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"),
                         (F.col(path).cast("string") if path else F.lit("")).alias("path")).where(body.rlike(CANDIDATE))
    # What lies between the candidates, in order: the text before and after each of them.
    between = F.split(body, CANDIDATE)
    around = F.transform(between, lambda x: F.struct(F.right(x, F.lit(NEAR)).alias("end"), F.left(x, F.lit(NEAR)).alias("start")))
    found = F.arrays_zip(F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0)).alias("candidate"), around.alias("left"))
    pieces = chosen.select("doc_id", "path", found.alias("found"))
    joined = F.zip_with("found", F.slice("found", 2, F.size("found")), lambda a, b: F.struct(
        a["candidate"].alias("candidate"), a["left"]["end"].alias("before"), b["left"]["start"].alias("after")))
    return (pieces.select("doc_id", "path", F.posexplode(joined).alias("place", "f"))
            .where("f.candidate IS NOT NULL").select("doc_id", "place", "path", "f.*"))


def _features() -> dict[str, Column]:
    c, before, after, path = F.col("candidate"), F.col("before"), F.col("after"), F.coalesce(F.col("path"), F.lit(""))
    size = F.length(c)

    def share(pattern: str) -> Column:
        return F.regexp_count(c, F.lit(pattern)) / size

    return {
        "size": size,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "vowels": share("[AEIOUaeiou]"),
        "transitions": share("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "different": F.size(F.array_distinct(F.split(c, ""))) / size,
        "word_share": 1 - F.length(F.regexp_replace(F.lower(c), "|".join(sorted(FRAGMENTS, key=len, reverse=True)), "")) / size,
        "example_path": path.rlike(EXAMPLES).cast("int"),
        "path_depth": F.regexp_count(path, F.lit("/")),
        "named": before.rlike(NAMES + "\\W*$").cast("int"),
        "assigned": before.rlike("[=:]\\s*[\"']?$").cast("int"),
        "quoted": after.rlike("^[\"']").cast("int"),
        "word_before": F.length(F.regexp_extract(before, "(\\w*)\\W*$", 1)),
        "word_after": F.length(F.regexp_extract(after, "^\\W*(\\w*)", 1)),
    }


def _with_features(findings: DataFrame) -> DataFrame:
    return findings.select("*", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"_{n}") for n, c in _features().items()])


def train_secret_forest(findings: DataFrame, label: str = "is_secret", max_labelled: int = MAX_LABELLED,
                        trees: int = 20, depth: int = 6, seed: int = 7) -> PipelineModel | None:
    """A random forest for findings as :func:`find_candidates` returns them,
    with a 0/1 column ``label``; unlabelled ones are ignored.

    Of more than ``max_labelled`` findings, those with the smallest hashes are
    used. Without a labelled finding there is no forest (None).
    """
    order = F.xxhash64("candidate", "before", "doc_id", "place")
    rows = findings.where(F.col(label).isNotNull()).orderBy(order, "candidate").limit(max_labelled)
    rows = _with_features(rows).withColumn("_label", F.col(label).cast("double")).checkpoint()
    if rows.isEmpty():
        return None
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_all", probabilityCol="_chance", rawPredictionCol="_raw",
                                    predictionCol="_is", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=[f"_{n}" for n in _features()], outputCol="_all"), forest]).fit(rows)


def scan_secrets(docs: DataFrame, forest: PipelineModel | None, threshold: float = 0.5, path: str | None = None,
                 text: str = "text", key: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``place`` (number of the candidate in its text), ``length``,
    ``secret_sha256``, ``probability`` for every candidate that is a secret at
    least as likely as ``threshold``; ``keep`` names more columns of it.

    Whole texts are scanned. Null and empty texts have no candidates; repeated
    rows are reported each; a null path counts as empty. Without a forest nothing
    is known to be a secret and the result is empty.
    """
    judged = _with_features(find_candidates(docs, path, text, key))
    if forest is None:
        judged, chance = judged.where(F.lit(False)), F.lit(0.0)
    else:
        judged, chance = forest.transform(judged), F.get(vector_to_array("_chance"), F.lit(1))
    return (judged.withColumn("probability", F.coalesce(chance, F.lit(0.0))).where(F.col("probability") >= threshold)
            .select("doc_id", "place", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("secret_sha256"),
                    "probability", *keep))
