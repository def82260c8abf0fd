"""Find secrets in documents: candidates by pattern, false positives removed by a random forest.

A candidate is a value assigned to a name like ``password``, whatever it is made
of, or a long run of letters, digits and ``+/_-`` with a digit in it. What tells a secret from an order number or a file name is how long and how mixed it
is, how much of it is made of known words, where the document comes from, and
the words around it. The forest learns that from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.sources.stored import stage_table

CANDIDATE = r"[A-Za-z0-9+/_\-]{12,}"
# A name that secrets are assigned to, up to the value, and the place where such a value starts.
ASSIGNMENT = r"""(?i:passw(?:or)?d|passphrase|passcode|pwd|secret|token|key|credential)[\w\-]{0,30}["'\]]{0,2}\s{0,20}[:=]{1,2}>?\s{0,20}"""
VALUE_START = rf"(?<=[:=]>?\s{{0,20}})(?=[^\s:=>])(?<={ASSIGNMENT})"
# Put before assigned values. They end with their quotes, or else before white space and closing punctuation.
MARK = "\x01"
VALUE = r"""^(?:"([^"\\\n]*+(?:\\.[^"\\\n]*+)*+)|'([^'\\\n]*+(?:\\.[^'\\\n]*+)*+)|([^\s"']\S*?)[,;)\]}]*(?=\s|$))"""
# Runs of letters that the dictionary may know, and the share of all such runs from which it does.
FRAGMENT, KNOWN_SHARE = "[a-z]{3,}", 1e-5
CONTEXT_FEATURES = 128
TRAINING_FINDINGS = 20_000


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, path, word_no, candidate, assigned, before, after): every candidate with the two words before it and the one after.

    ``assigned`` marks values of names like ``password``; one that holds such
    an assignment itself is cut there. ``word_no`` is the word a value starts in.
    """
    text = F.translate("text", MARK, "\x02")
    marked = F.when(text.rlike(ASSIGNMENT), F.regexp_replace(text, VALUE_START, MARK)).otherwise(text)
    texts = docs.where(F.col("text").rlike(CANDIDATE) | F.col("text").rlike(ASSIGNMENT))
    words = texts.select("doc_id", F.coalesce("source", F.lit("")).alias("path"), marked.alias("marked")).withColumn("words", F.split("marked", r"\s+"))

    def finding(no: Column, candidate: Column, assigned: bool) -> Column:
        return F.struct(no.alias("word_no"), candidate.alias("candidate"), F.lit(assigned).alias("assigned"))

    def runs(i: Column) -> Column:
        rest = F.regexp_replace(F.element_at("words", i), rf"""{MARK}(?:"[^"]*|'[^']*|\S+)""", " ")
        return F.transform(F.filter(F.regexp_extract_all(rest, F.lit(CANDIDATE), F.lit(0)), lambda c: c.rlike("[0-9]")), lambda c: finding(i, c, False))

    numbers = F.sequence(F.lit(1), F.size("words"))
    spots = F.filter(numbers, lambda i: F.element_at("words", i).rlike(CANDIDATE))
    starts = F.flatten(F.transform(F.filter(numbers, lambda i: F.element_at("words", i).contains(MARK)), lambda i: F.array_repeat(i, F.size(F.split(F.element_at("words", i), MARK)) - 1)))
    values = F.transform(F.slice(F.split("marked", MARK), 2, 1 << 30), lambda v: F.concat(*(F.regexp_extract(v, VALUE, group) for group in (1, 2, 3))))
    assigned = F.filter(F.zip_with(starts, values, lambda no, v: finding(no, v, True)), lambda f: F.trim(f["candidate"]) != "")
    at = words.select("doc_id", "path", "words", F.explode(F.concat(assigned, F.flatten(F.transform(spots, runs)))).alias("found")).select("doc_id", "path", "words", "found.*")

    def word(i: Column) -> Column:
        return F.translate(F.lower(F.coalesce(F.try_element_at("words", F.nullif(i, F.lit(0))), F.lit(""))), MARK, "")

    no = F.col("word_no")
    before = F.array(F.when(no > 2, word(no - 2)).otherwise(""), F.when(no > 1, word(no - 1)).otherwise(""))
    return at.select("doc_id", "path", "word_no", "candidate", "assigned", before.alias("before"), word(no + 1).alias("after"))


def known_fragments(docs: DataFrame) -> DataFrame:
    """The dictionary: frequent runs of letters in all documents, at most ``1 / KNOWN_SHARE`` of them."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(FRAGMENT), F.lit(0))).alias("fragment"))
    counts = stage_table(runs.groupBy("fragment").agg(F.count("*").alias("n")), "fragments")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= KNOWN_SHARE * total).select("fragment")


def describe(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the forest's inputs to findings."""
    runs = findings.select("candidate").distinct().select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit(FRAGMENT), F.lit(0))).alias("fragment"))
    covered = runs.join(F.broadcast(dictionary), "fragment").groupBy("candidate").agg(F.sum(F.length("fragment")).alias("covered"))
    shape = F.col("candidate")
    for run, mark in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        shape = F.regexp_replace(shape, run, mark)
    length = F.length("candidate").cast("double")
    context = F.array(F.concat(F.lit("path "), "path"), F.concat(F.lit("1 "), F.col("before")[0]), F.concat(F.lit("2 "), F.col("before")[1]), F.concat(F.lit("3 "), "after"))
    return findings.join(covered, "candidate", "left").withColumns({
        "length": length,
        "transitions": (F.length(shape) - 1) / length,
        "digits": F.length(F.regexp_replace("candidate", "[^0-9]", "")) / length,
        "dictionary": F.coalesce("covered", F.lit(0)) / length,
        "named": F.col("assigned").cast("double"),
        "context": context,
    }).drop("covered")


def scan_secrets(docs: DataFrame, labelled: DataFrame, most: int = TRAINING_FINDINGS) -> DataFrame:
    """(doc_id, word_no, candidate, score, is_secret) for every candidate in ``docs``.

    ``labelled`` holds findings as ``find_candidates`` gives them, with a
    boolean ``is_secret``; up to ``most`` of them, picked by a hash, train the
    forest. ``score`` is its probability of a secret. Labels of one kind only
    can't tell findings apart; then all findings are of that kind. Without any
    label, ``score`` and ``is_secret`` are null.
    ``word_no`` counts the document's words from 1. Null texts have no
    findings; repeated documents have repeated ones.
    """
    findings = stage_table(find_candidates(docs), "findings")
    dictionary = known_fragments(docs)
    picked = labelled.where("is_secret is not null").orderBy(F.xxhash64("doc_id", "word_no", "candidate")).limit(most)
    picked = stage_table(describe(picked, dictionary).withColumn("label", F.col("is_secret").cast("double")), "labelled-findings")
    out = ["doc_id", "word_no", "candidate"]
    lowest, highest = picked.agg(F.min("label"), F.max("label")).first()
    if lowest == highest:
        score = F.lit(lowest).cast("double")
        return findings.select(*out, score.alias("score"), score.cast("boolean").alias("is_secret"))
    forest = Pipeline(stages=[
        HashingTF(inputCol="context", outputCol="words", numFeatures=CONTEXT_FEATURES),
        VectorAssembler(inputCols=["length", "transitions", "digits", "dictionary", "named", "words"], outputCol="features"),
        RandomForestClassifier(numTrees=30, maxDepth=6, seed=1),
    ]).fit(picked)
    scored = forest.transform(describe(findings, dictionary)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*out, "score", (F.col("score") >= 0.5).alias("is_secret"))
