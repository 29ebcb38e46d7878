"""Secret scanning with a random forest that removes false positives.

Candidates are all values assigned to a credential's name, runs that begin like an issued key,
and other long runs of key-like characters. Each is described by its length, its changes
between letters and digits, how much of it is made of ordinary words, the path of its
document and the words before it. A forest fitted on labelled findings decides; its trees
are evaluated as column expressions beside the text, so no text is shuffled.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.session import materialize
from urnestat.sources.tables import Tables

KEY_CHARS = "A-Za-z0-9+/_-"
CONTEXT_CHARS = 48
NAME_CHARS = 256
MASK = "[SECRET]"

# Words of placeholders, paths and identifiers, which real keys are not made of.
ORDINARY_WORDS = ("account", "admin", "article", "change", "class", "client", "config", "data", "default", "demo",
                  "dummy", "example", "false", "file", "image", "index", "key", "local", "name", "none", "null",
                  "number", "page", "pass", "password", "path", "placeholder", "public", "sample", "secret", "server",
                  "session", "string", "test", "token", "true", "undefined", "user", "value", "version", "your")
CREDENTIAL_WORDS = ("api.?key|access.?key|auth(?!ors?(?![a-z]))|bearer|credential|passphrase|passw|private.?key|pwd|"
                    "secret(?!ar)|token")
TEST_PATHS = r"(^|[/_.-])(docs?|examples?|fixtures?|mocks?|samples?|tests?)([/_.-]|$)"
# How issued keys of well-known services begin.
ISSUED_KEYS = "(?:AKIA|ASIA|AIza|ghp_|gho_|ghs_|github_pat_|glpat-|sk-|sk_live_|rk_live_|xox[abprs]-)"
# A whole issued key; sk- also begins names in lower case.
WHOLE_KEY = f"(?<![A-Za-z0-9]){ISSUED_KEYS}(?![a-z_-]*+(?![{KEY_CHARS}]))[{KEY_CHARS}]{{16}}"

# What stands before an assigned value: a name with a credential's word in it, a sign such as
# = or :, perhaps a type, an opening quote (group 2) and an authentication scheme. The
# possessive repeats keep the search linear in the text.
_NAME = r"(?:(?i:api|access|private) )?+[A-Za-z0-9_.-]++\\?[\"'`]?[\])]?[ \t]{0,16}+"
_SCHEME = "(?i:bearer|basic|digest|token)[ ]{1,4}"
ASSIGNMENT = (rf"(?<![A-Za-z0-9_.-])(?={_NAME}[:=>])(?=[A-Za-z0-9_. -]*?(?i:{CREDENTIAL_WORDS})){_NAME}"
              r"(?::[ ]?(?:str|string|String|bytes|Optional\[str\])[ ]?=|[:=]{1,3}+>?|>)[ \t]{0,16}+"
              rf"(?:[bfruBFRU]{{1,2}}(?=[\"']))?+(\\?[\"'`])?+(?:{_SCHEME})?+")
# Up to the closing quote; without quotes up to a space, the next setting or closing punctuation.
ASSIGNED_VALUE = (rf"(?:(?<=[\"'`](?:{_SCHEME})?)(?:(?!\2)(?:\\.|[^\n]))++(?=\2)"
                  r"|(?:(?![&,;][A-Za-z0-9_.-]++=|</|[.,;)\]}]{1,4}+(?:[\s\"'`]|$))[^\s\"'`])++)")
# Group 1 is what stands before an assigned value. Other runs are issued keys, or have at
# least 16 characters with a digit among them.
CANDIDATE = (f"(?<![A-Za-z0-9])(?:({ASSIGNMENT}){ASSIGNED_VALUE}|{ISSUED_KEYS}[{KEY_CHARS}]++={{0,2}}"
             f"|(?<![{KEY_CHARS}])(?=[A-Za-z+/_-]*+[0-9])[{KEY_CHARS}]{{16,}}={{0,2}})")

# Values that name, compute or describe something: placeholders, addresses, paths and sentences,
PLAIN = (r"^(?:\$[({]|\$[A-Z_]+$|\{\{|<.*>$|%[sd({]|[*.xX]+$|[a-z]+://[^@]*$|(?:~|\.{1,2})?/(?:[a-z._-]+/)+|(?=\D*+$)\S*+\s)")
# and without quotes also calls and dotted names;
PLAIN_CODE = r"^(?:[A-Za-z_][A-Za-z0-9_.]*[(\[]|[A-Za-z_]{1,30}(?:\.[A-Za-z_]{1,30})+$)"
# after a colon also single words, and numbers unless a password is set.
PLAIN_WORD, PLAIN_NUMBER = "^[A-Za-z][a-z]{0,14}$", "^[0-9.,%-]+$"

TREES = 20
DEPTH = 6
# Labelled findings of each kind that the forest is fitted on, chosen by hash.
MAX_FINDINGS = 10_000
# Rarer kinds are repeated up to this number, so that no tree's random sample misses them.
LEAST_FINDINGS = 200
LEAST_VOTES = 0.5
FEATURES = ("length", "digits", "changes", "variety", "ordinary", "test_path", "credential", "assigned", "issued",
            "plain")


def _describe(value: Column, before: Column, path: Column) -> Column:
    length = F.length(value)
    lower = F.lower(value)
    changes = F.regexp_count(value, F.lit("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"))
    plain = F.length(F.regexp_replace(lower, "|".join(sorted(ORDINARY_WORDS, key=len, reverse=True)), ""))
    near = F.right(before, F.lit(CONTEXT_CHARS))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    given = F.right(before, F.lit(NAME_CHARS)).rlike(f"{ASSIGNMENT}$")
    bare = ~near.rlike(f"[\"'`]$|{_SCHEME}$")
    plain_value = (value.rlike(PLAIN) | (bare & value.rlike(PLAIN_CODE))
                   | (bare & near.rlike("[:>]\\s*$") & value.rlike(PLAIN_WORD))
                   | (value.rlike(PLAIN_NUMBER) & ~near.rlike("(?i)(passw|pwd)[^\\n]{0,24}$")))
    return F.struct(
        value.alias("value"), length.cast("double").alias("length"),
        (F.regexp_count(value, F.lit("[0-9]")) / length).alias("digits"), (changes / length).alias("changes"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.sqrt(length)).alias("variety"),
        (1 - plain / length).alias("ordinary"), flag(F.lower(path).rlike(TEST_PATHS)).alias("test_path"),
        flag(given | near.rlike(f"(?i)({CREDENTIAL_WORDS})[^\\n]{{0,24}}$")).alias("credential"),
        flag(given | near.rlike("[:=]\\s*[\"'`]?$")).alias("assigned"),
        flag(value.rlike(WHOLE_KEY)).alias("issued"), flag(plain_value).alias("plain"))


def with_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``(doc, parts, candidates)``: each row, the text between its candidates, and the
    candidates with their features. Null texts have neither."""
    text, where = F.col("text"), F.col(path) if path in docs.columns else F.lit(None).cast("string")
    has = F.size("found") > 0
    return (docs.select(F.struct(*docs.columns).alias("doc"), text.alias("text"), where.alias("path"),
                        F.coalesce(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.array().cast("array<string>")).alias("found"))
            # Most texts have no candidate and are searched only once.
            .select("doc", "path", "found", F.when(has, F.split("text", CANDIDATE, -1)).otherwise(F.array("text")).alias("parts"),
                    F.when(has, F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(1)))
                    .otherwise(F.array().cast("array<string>")).alias("names"))
            # A name before a value is no part of the value.
            .select("doc", "path", F.zip_with("parts", "names", lambda part, name: F.concat(part, F.coalesce(name, F.lit(""))))
                    .alias("parts"), F.zip_with("found", "names", lambda found, name: F.substr(found, F.length(name) + 1))
                    .alias("values"))
            .select("doc", "parts", F.filter(
                F.zip_with("values", "parts", lambda value, before: _describe(value, before, F.col("path"))),
                lambda c: c["value"].isNotNull()).alias("candidates")))


def label_findings(findings: DataFrame) -> DataFrame:
    """``findings`` (features and value) with a ``label`` for corpora without reviewed ones:
    issued keys of known services, and varied values assigned to a credential's name."""
    assigned = "credential = 1 and assigned = 1 and test_path = 0 and plain = 0 and variety >= 1.2 and ordinary < 0.3"
    return findings.withColumn("label", F.expr(f"issued = 1 or ({assigned})").cast("double"))


def choose_findings(labelled: DataFrame, max_findings: int = MAX_FINDINGS) -> DataFrame:
    """At most ``max_findings`` different ones of each label, in the order of the values' hashes."""
    order, labelled = F.xxhash64("value"), labelled.select("label", "value", *FEATURES).distinct()
    kinds = [labelled.where(F.col("label") == kind).orderBy(order, *FEATURES).limit(max_findings) for kind in (0.0, 1.0)]
    return kinds[0].unionByName(kinds[1])


def fit_forest(labelled: DataFrame, max_findings: int = MAX_FINDINGS) -> str:
    """A SQL expression over a candidate ``c``: the share of the trees that take it for a
    secret. With findings of one kind only, or none, it is constant."""
    sample = materialize(choose_findings(labelled, max_findings))
    kinds = sample.groupBy("label", "issued").count().collect()
    present = {r["label"] for r in kinds}
    if len(present) < 2:
        return str(float(1.0 in present))
    times = F.coalesce(*[F.when((F.col("label") == r["label"]) & (F.col("issued") == r["issued"]),
                                F.lit(-(-LEAST_FINDINGS // r["count"]))) for r in kinds])
    sample = sample.withColumn("time", F.explode(F.sequence(F.lit(1), times)))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=3, featureSubsetStrategy="sqrt").fit(rows)
    return "(" + " + ".join(_tree_sql(tree.toDebugString) for tree in model.trees) + f") / {float(len(model.trees))}D"


def _tree_sql(described: str) -> str:
    """A fitted tree's printed rules as nested CASE expressions."""
    rules = re.findall(r"If \(feature (\d+) <= (\S+)\)|(Else)|Predict: (\S+)", described)

    def node() -> str:
        feature, bound, _, leaf = rules.pop(0)
        if leaf:
            return f"{float(leaf)}D"
        low = node()
        rules.pop(0)
        return f"CASE WHEN c.{FEATURES[int(feature)]} <= {float(bound)!r}D THEN {low} ELSE {node()} END"

    return node()


def find_secrets(docs: DataFrame, forest: str | None = None, path: str = "source") -> DataFrame:
    """``(doc, candidates, secrets, redacted)`` of every row of ``docs(text, ...)``: the
    candidates with their ``votes``, those taken for secrets, and the text with each secret
    masked. Null texts stay null; ``forest`` is fitted on findings labelled by
    ``label_findings`` unless given."""
    rows = with_candidates(docs, path)
    if forest is None:
        found = materialize(rows.select(F.explode("candidates").alias("c")).select("c.*"))
        forest = fit_forest(label_findings(found))
    judged = rows.withColumn("candidates", F.expr(
        f"transform(candidates, c -> named_struct('value', c.value, 'votes', double({forest})))"))
    shown = F.transform("candidates", lambda c: F.when(c["votes"] >= LEAST_VOTES, F.lit(MASK)).otherwise(c["value"]))
    woven = F.flatten(F.zip_with("parts", shown, lambda part, value: F.array(part, F.coalesce(value, F.lit("")))))
    return judged.select("doc", "candidates", F.filter("candidates", lambda c: c["votes"] >= LEAST_VOTES).alias("secrets"),
                         F.when(F.col("doc.text").isNotNull(), F.array_join(woven, "")).alias("redacted"))


def redact(docs: DataFrame, path: str = "source") -> DataFrame:
    """``docs`` with the secrets in ``text`` masked, and ``n_chars``, if there, counted anew."""
    rows = find_secrets(docs, path=path)
    new = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast(dict(docs.dtypes).get("n_chars", "int"))}
    return rows.select(*[(new[c] if c in new else F.col("doc")[c]).alias(c) for c in docs.columns])


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Candidates and secrets of every document; secrets are named by their SHA-256 digest."""
    docs = Tables(spark, root).read("documents").select("doc_id", "source", "text")
    return find_secrets(docs).select(
        "doc.doc_id", F.size("candidates").alias("n_candidates"), F.size("secrets").alias("n_secrets"),
        F.transform("secrets", lambda s: F.sha2(s["value"].cast("binary"), 256)).alias("secret_digests"),
        F.array_max("candidates.votes").alias("top_votes"))
