"""Scanning texts for credentials, with a random forest that removes the false positives.

A generous pattern finds everything that might be a secret. A forest, trained on findings that
people have labelled, then judges each by its length, its character transitions, how much of it is
dictionary words, its file's path and the words next to it. The trees are turned into SQL, so the
scan of a corpus is made of built-in expressions alone.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotally.functions.arrays import let
from biotally.llm.corpus import text_or_empty
from biotally.operators.shaping import with_columns_no_pushdown
from biotally.storage import Scratch, materialize

# A value of eight characters or more after = or :, or any run of twenty key-like characters.
CANDIDATE_PATTERN = (
    r"""(?<=[:=] ?["']?)(?!//)[\w+/~!@#$%^&*.-]{8,}+={0,2}"""
    r"""|(?<![\w+/-])[\w+/-]{20,}+={0,2}"""
)

_CONTEXT_CHARS = 48
_NUM_CONTEXT_WORDS = 3
_WORD_LENGTHS = range(3, 11)

# The model keeps at most so many dictionary words, and so many cues for paths and for neighbours.
_DICTIONARY_SIZE = 4096
_MAX_KEYWORDS = 256


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """One row per possible secret: ``doc_id``, ``path``, ``start``, ``end`` and the ``candidate``.

    Offsets count code points, and ``before`` and ``after`` are the text next to it in its line.
    ``path`` names the column that says where a document came from.
    """
    text = text_or_empty()
    origin = (F.col(path) if path else F.lit(None)).cast("string").alias("path")
    matched = with_columns_no_pushdown(
        docs.select("doc_id", origin, "text"),
        {"matches": F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)},
    ).filter(F.size("matches") > 0)

    def in_context(gaps: Column) -> Column:
        return F.transform(
            "matches",
            lambda match, index: F.struct(
                index.alias("index"),
                match.alias("candidate"),
                (F.length(gaps[index]) + F.length(match)).alias("stride"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    found = materialize(
        matched.withColumn("row", F.monotonically_increasing_id()).select(
            "row",
            "doc_id",
            "path",
            F.inline(let(F.split(text, CANDIDATE_PATTERN), in_context)),
        )
    )
    end = F.sum("stride").over(Window.partitionBy("row").orderBy("index"))
    return found.select(
        "doc_id",
        "path",
        (end - F.length("candidate")).alias("start"),
        end.alias("end"),
        "candidate",
        F.substring_index("before", "\n", -1).alias("before"),
        F.substring_index("after", "\n", 1).alias("after"),
    )


def _words(column: str) -> Column:
    """The lower-cased words of a column, with names in camel case taken apart."""
    spaced = F.regexp_replace(
        F.coalesce(column, F.lit("")), r"(?<=\p{Ll})(?=\p{Lu})", " "
    )
    return F.regexp_extract_all(F.lower(spaced), F.lit(r"\p{L}+"), 0)


def _words_before() -> Column:
    """The words before a candidate, the nearest first."""
    return F.slice(F.reverse(_words("before")), 1, _NUM_CONTEXT_WORDS)


def _context_words() -> Column:
    return F.concat(_words_before(), F.slice(_words("after"), 1, _NUM_CONTEXT_WORDS))


@dataclass(frozen=True)
class Vocabulary:
    """What the labelled findings teach about words.

    ``dictionary`` holds the usual words around findings. The cues give the log odds that a finding
    is a secret if a word is in its path, or next to it.
    """

    dictionary: list[str]
    path_cues: dict[str, float]
    neighbour_cues: dict[str, float]

    @classmethod
    def learn(cls, labelled: DataFrame) -> "Vocabulary":
        word = F.col("word")
        usual = (
            labelled.select(
                F.explode(F.concat(_words("before"), _words("after"))).alias("word")
            )
            .filter(word.rlike(rf"\A[a-z]{{{_WORD_LENGTHS[0]},{_WORD_LENGTHS[-1]}}}\z"))
            .groupBy(word)
            .count()
            .orderBy(F.desc("count"), word)
        )
        dictionary = [row.word for row in usual.head(_DICTIONARY_SIZE)]
        return cls(
            dictionary,
            _fit_keyword_log_odds(labelled, _words("path")),
            _fit_keyword_log_odds(labelled, _context_words()),
        )

    def _covered_letters(self) -> Column:
        """How many characters of the candidate lie in a dictionary word."""
        known = ", ".join(f"'{word}'" for word in self.dictionary) or "NULL"
        return F.expr(f"""
            aggregate(regexp_extract_all(lower(candidate), '[a-z]{{3,64}}', 0), 0, (total, run) ->
                total + bit_count(aggregate(sequence(0, length(run) - 3), 0L, (covered, start) ->
                    aggregate(array{tuple(_WORD_LENGTHS)}, covered, (marks, size) -> if(
                        start + size <= length(run) AND substr(run, start + 1, size) IN ({known}),
                        marks | shiftleft(shiftleft(1L, size) - 1, start),
                        marks)))))""")

    def features(self) -> Column:
        """The numbers that the forest sees of a row of ``find_candidates``."""
        length = F.length("candidate")

        def share(pattern: str) -> Column:
            return F.try_divide(F.regexp_count("candidate", F.lit(pattern)), length)

        path = _look_up_log_odds(_words("path"), self.path_cues)
        neighbours = _look_up_log_odds(_context_words(), self.neighbour_cues)
        named = {
            "length": length,
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "punctuation": share("[^A-Za-z0-9]"),
            "changes of case": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
            "changes between letter and digit": share(
                "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
            ),
            "doubled characters": share(r"(.)(?=\1)"),
            "vowels after consonants": share("(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
            "dictionary coverage": F.try_divide(self._covered_letters(), length),
            "most harmless word of the path": F.array_min(path),
            "most suspect word of the path": F.array_max(path),
            "word before": F.get(
                _look_up_log_odds(_words_before(), self.neighbour_cues), 0
            ),
            "most harmless neighbour": F.array_min(neighbours),
            "most suspect neighbour": F.array_max(neighbours),
            "assigned": F.col("before").rlike(r"""[:=] ?["']?\z"""),
        }
        return F.array(
            *(F.coalesce(each.cast("double"), F.lit(0.0)) for each in named.values())
        )


def _fit_keyword_log_odds(labelled: DataFrame, words: Column) -> dict[str, float]:
    """The smoothed log odds of the words that tell most about the label."""
    secret = F.col("is_secret")
    odds = F.log((F.count_if(secret) + 5) / (F.count_if(~secret) + 5))
    telling = (
        labelled.select(secret, F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(odds.alias("odds"), (F.abs(odds) * F.sqrt(F.count("*"))).alias("evidence"))
        .orderBy(F.desc("evidence"), "word")
    )
    return {row.word: row.odds for row in telling.head(_MAX_KEYWORDS)}


def _look_up_log_odds(words: Column, cues: Mapping[str, float]) -> Column:
    listed = F.lit(",".join(f"{word}:{odds}" for word, odds in cues.items()))
    table = F.str_to_map(listed).cast("map<string, double>")
    return F.transform(
        words, lambda word: F.coalesce(F.try_element_at(table, word), F.lit(0.0))
    )


def _tree_as_sql(description: str) -> str:
    """A tree's vote as an expression over ``features``, from its description in prefix order."""

    def node(lines: Iterator[re.Match]) -> str:
        feature, bound, vote = next(lines).groups()
        return (
            vote or f"if(features[{feature}] <= {bound}D, {node(lines)}, {node(lines)})"
        )

    return node(
        re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)", description)
    )


@dataclass(frozen=True)
class SecretModel:
    """A trained forest: plain words, numbers and SQL, so ``dataclasses.asdict`` can save it."""

    vocabulary: Vocabulary
    trees: list[str]

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the share of trees that see a secret, and the verdict ``is_secret``."""
        score = sum(map(F.expr, self.trees)) / len(self.trees)
        return (
            with_columns_no_pushdown(
                candidates, {"features": self.vocabulary.features()}
            )
            .withColumn("score", score)
            .withColumn("is_secret", F.col("score") >= threshold)
            .drop("features")
        )


def train_secret_model(
    labelled: DataFrame,
    max_rows: int = 100_000,
    trees: int = 32,
    depth: int = 8,
    seed: int = 0,
) -> SecretModel:
    """Fit a forest to rows of ``find_candidates`` that have been given a boolean ``is_secret``.

    Rows without a candidate or label are ignored, and a repeated one counts once. Of the rest, a
    random sample of at most ``max_rows`` is used. Without any, the model calls every candidate a
    secret, since nothing has been shown to be harmless.
    """
    columns = ["candidate", "before", "after", "path", "is_secret"]
    usable = (
        labelled.select(*columns).dropna(subset=["candidate", "is_secret"]).distinct()
    )
    with Scratch(labelled.sparkSession) as scratch:
        sample = scratch.store(
            usable.orderBy(F.xxhash64(F.lit(seed), *columns)).limit(max_rows)
        )
        vocabulary = Vocabulary.learn(sample)
        if sample.isEmpty():
            return SecretModel(vocabulary, ["1"])
        label = F.col("is_secret").cast("double").alias("label")
        examples = scratch.store(
            sample.select(vocabulary.features().alias("features"), label)
        )
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
            examples.withColumn("features", array_to_vector("features"))
        )
    return SecretModel(
        vocabulary, [_tree_as_sql(tree.toDebugString) for tree in forest.trees]
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Every candidate in the texts with the model's ``score`` and its verdict ``is_secret``.

    A finding has ``doc_id``, ``path``, ``start`` and ``end``. Its ``sha256`` stands for its text,
    so the report does not spread the secrets. A null or empty text has no findings, a null path
    gives no cue, repeated rows each report theirs, and a score equal to the threshold is a secret.
    """
    judged = model.judge(find_candidates(docs, path), threshold)
    fingerprint = F.sha2("candidate", 256).alias("sha256")
    return judged.select(
        "doc_id", "path", "start", "end", fingerprint, "score", "is_secret"
    )
