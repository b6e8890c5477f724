"""Find secrets such as keys and passwords in texts, and tell them from harmless look-alikes.

Candidates are runs of letters and digits that no ordinary word looks like, and
whatever is assigned to a name.  A random forest, trained on findings that people or other tools have labelled,
judges each by its make-up, its path and the word before it.  All work is done
by DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import stored

#: A run of at least 12 letters, digits or signs used in keys, with a digit in it.
_RUN = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+"
#: What stands between a name and the value assigned to it: = or : with blanks, and an opening quote.
_ASSIGNS = r"(?<=[^\s=:])[ \t]*+[=:]++>?+[ \t]*+(?:\\*+[\"'])?+"
#: Part of a value without quotes: no further assignment, no markup tag, and no punctuation that ends the value.
_PART = r"(?:(?![&,;][\w.-]++[=:]|</?\w++ ?/?>)(?:[^\s\"'=:&,;.)\]}>\\]|[&,;.)\]}>\\]++(?![\s\"']|\z)))++"
#: An assigned value: all between quotes, or up to a blank.  The bound keeps long chains of = or : linear;
#: what follows each of these signs is a value of its own as well.
_ASSIGNED = (
    r"(?<=[\s=:>]\")(?:[^\"\\\n]|\\.)++(?=\")|(?<=[\s=:>]')(?:[^'\\\n]|\\.)++(?=')"
    rf"|{_PART}(?:[=:]++{_PART}){{0,8}}+=*+"
)
#: The word before a value with the signs after it.
_BEFORE = r"(?<![^\s=:\"'>\\])[^\s=:\"'>\\]{1,40}+[\s=:\"'>\\]{1,20}+"
#: An assigned value or else a run, and what is before it.  Values are not consumed, so one can also be the word
#: before the next or hold another.
_CANDIDATE = rf"(?:{_ASSIGNS}(?=({_ASSIGNED}))|(?=({_RUN})))(?:(?<=({_BEFORE}))|)"
MEASURES = ["length", "digits", "capitals", "changes", "variety", "dictionary", "assigned"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate in whole texts: ``doc_id``, ``number`` in the text, ``value``, ``before``, ``path``.

    An assigned value can hold further candidates, which are listed as well.
    ``before`` is the preceding word with the signs after it.  ``path`` is the
    table's ``source``, or empty without one.  A NULL text has no candidates.
    """
    path = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    assigned, run, before = (F.regexp_extract_all(F.col("text"), F.lit(_CANDIDATE), F.lit(group)) for group in (1, 2, 3))
    last = F.concat(F.array(F.lit("")), assigned)
    matches = F.arrays_zip(assigned.alias("assigned"), run.alias("run"), before.alias("before"), last.alias("last"))
    # A run that is all of an assigned value matches again right after it.
    matches = F.filter(matches, lambda match: (match["run"] == "") | (match["run"] != match["last"]))
    found = docs.where(F.col("text").rlike("[0-9=:]")).select("doc_id", path.alias("path"), F.posexplode(matches).alias("number", "match"))
    return found.select("doc_id", "number", F.concat("match.assigned", "match.run").alias("value"), "match.before", "path")


def _common_words(docs: DataFrame, words: int) -> list[str]:
    """The ``words`` most frequent words of 3 to 30 letters in all texts, in lower case."""
    found = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(3, 30))
    # Stored first, so that tasks pass their words to one another and not all to the driver.
    return [r.word for r in stored(found.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words)).collect()]


def _any_of(words: list[str]) -> str:
    """A pattern for the longest of the words that stands at a place, branching by first letter."""
    groups = groupby(sorted(words, key=lambda word: (word[0], -len(word), word)), key=lambda word: word[0])
    return "|".join(f"{first}(?:{'|'.join(word[1:] for word in group)})" for first, group in groups) or "(?!)"


def _measured(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's inputs: shares are of the value's length."""
    size = F.length("value")
    known = _any_of(dictionary)
    changes = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"
    return findings.withColumns(
        {
            "length": size.cast("double"),
            "digits": F.regexp_count("value", F.lit("[0-9]")) / size,
            "capitals": F.regexp_count("value", F.lit("[A-Z]")) / size,
            "changes": F.regexp_count("value", F.lit(changes)) / size,
            "variety": F.size(F.array_distinct(F.split("value", ""))) / size,
            "dictionary": 1 - F.length(F.regexp_replace(F.lower("value"), known, "")) / size,
            "assigned": F.col("before").rlike("[=:]").cast("double"),
            "word": F.lower(F.regexp_extract("before", r"^([^\s=:\"'>\\]*)", 1)),
        }
    )


class SecretModel:
    """A trained forest with the dictionary that its inputs use; without a forest, all findings get ``chance``."""

    def __init__(self, forest: PipelineModel | None, dictionary: list[str], chance: float = 0.0):
        self.forest, self.dictionary, self.chance = forest, dictionary, chance


def fit_secret_model(findings: DataFrame, docs: DataFrame, rows: int = 5_000, words: int = 5_000) -> SecretModel:
    """Train on about ``rows`` labelled findings: ``value``, ``before``, ``path`` and ``secret`` (0 or 1).

    The dictionary is the ``words`` most frequent words of 3 to 30 letters in all
    texts of ``docs``; the driver and every task hold it.  Findings with a NULL among their columns are passed over.
    With one label only, every finding gets that label; without findings, none is a secret.
    """
    usable = stored(findings.select("value", "before", "path", "secret").dropna())
    number = usable.count()
    sample = usable.sample(min(1.0, rows / max(1, number)), seed=13)
    labels = [float(r.secret) for r in usable.select("secret").distinct().collect()]
    if len(labels) < 2:
        return SecretModel(None, [], *labels)
    if sample.select("secret").distinct().count() < 2:  # one of the labels is so rare that chance missed it
        sample = sample.union(usable.where(F.col("secret") == 1).limit(rows)).union(usable.where(F.col("secret") == 0).limit(rows))
    dictionary = _common_words(docs, words)
    stages = [
        FeatureHasher(inputCols=["word", "path"], outputCol="around", numFeatures=64),
        VectorAssembler(inputCols=[*MEASURES, "around"], outputCol="features"),
        RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=20, maxDepth=6, seed=1),
    ]
    training = _measured(sample.withColumn("secret", F.col("secret").cast("double")), dictionary)
    return SecretModel(Pipeline(stages=stages).fit(training), dictionary)


def scan_secrets(docs: DataFrame, model: SecretModel, threshold: float = 0.5) -> DataFrame:
    """Judge every candidate in every whole text.

    Returns ``doc_id``, ``number`` (place among the text's candidates),
    ``value``, ``probability`` and ``secret`` (1 from ``threshold`` on).
    Texts without candidates, NULL and empty ones included, give no rows.
    Repeated rows give their candidates each; other columns are ignored.
    """
    if model.forest is None:
        judged, chance = find_candidates(docs), F.lit(model.chance)
    else:
        judged = model.forest.transform(_measured(find_candidates(docs), model.dictionary).drop("secret"))
        chance = vector_to_array("probability")[1]
    return judged.select("doc_id", "number", "value", chance.alias("probability"), (chance >= threshold).cast("int").alias("secret"))
