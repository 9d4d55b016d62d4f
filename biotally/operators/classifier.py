"""Predict the taxonomic kingdom from the spelling of a scientific name.

Latin suffixes are strong predictors: -myces indicates a fungus, -phyllum a plant and -ichthys an
animal. The model is naive Bayes over hashed word suffixes, so it trains in one pass and has a
fixed size.
"""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.functions.measures import REPORTED_KINGDOMS
from biotally.functions.text import is_usable, split_words

CLASSES = sorted(REPORTED_KINGDOMS.values())
SUFFIX_LENGTHS = (2, 4, 6)
FEATURE_COUNT = 2**16


def label_names(occurrences: DataFrame) -> DataFrame:
    """Return each usable name with its most frequent reported kingdom as ``label``.

    ``held_out`` flags about 3/16 of the names by hash, so the train/test split is deterministic.
    """
    name = F.col("scientific_name")
    votes = F.col("votes")
    top_class_pos = F.array_position(votes, F.array_max(votes)).cast("int")
    return (
        occurrences.filter(is_usable(name))
        .groupBy(name)
        .agg(
            F.array(
                *(F.count_if(F.col("kingdom") == label) for label in CLASSES)
            ).alias("votes")
        )
        .select(
            name,
            F.when(
                F.array_max(votes) > 0, F.element_at(F.lit(CLASSES), top_class_pos)
            ).alias("label"),
            F.substring(F.md5(name), 1, 1).isin("0", "1", "2").alias("held_out"),
        )
    )


def _extract_terms(name: Column) -> Column:
    """Extract each word and its suffixes, tagged by position as genus, epithet or other."""

    def extract_word_terms(word: Column, index: Column) -> Column:
        terms = F.array(
            word, *(F.right(word, F.lit(length)) for length in SUFFIX_LENGTHS)
        )
        position_tag = F.least(index, F.lit(2)).cast("string")
        return F.transform(terms, lambda term: F.concat(position_tag, term))

    return F.flatten(F.transform(split_words(F.lower(name)), extract_word_terms))


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df)


def train(names: DataFrame, num_features: int = FEATURE_COUNT) -> NaiveBayesModel:
    """Fit the model on the rows from ``label_names`` that have a label and are not held out."""
    examples = names.filter(F.col("label").isNotNull() & ~F.col("held_out")).select(
        (F.array_position(F.lit(CLASSES), F.col("label")) - 1).alias("label"),
        _extract_terms(F.col("scientific_name")).alias("terms"),
    )
    # Add-one smoothing of the priors; it also keeps a kingdom without examples in the model.
    priors = names.sparkSession.range(len(CLASSES), numPartitions=1).select(
        F.col("id").alias("label"), F.array().cast("array<string>").alias("terms")
    )
    training = _with_features(examples.unionByName(priors), num_features)
    return NaiveBayes(smoothing=0.1).fit(training)


def predict(names: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add each ``scientific_name``'s ``predicted_kingdom`` and its probability, ``confidence``."""
    terms = names.withColumn("terms", _extract_terms(F.col("scientific_name")))
    return model.transform(_with_features(terms, model.numFeatures)).select(
        *names.columns,
        F.get(F.lit(CLASSES), F.col("prediction").cast("int")).alias(
            "predicted_kingdom"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out accuracy of the model and of a majority-class baseline."""
    is_held_out = F.col("held_out")
    test_count = F.sum("tested")
    return (
        predictions.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(
            F.count_if(~is_held_out).alias("trained"),
            F.count_if(is_held_out).alias("tested"),
            F.count_if(
                is_held_out & (F.col("label") == F.col("predicted_kingdom"))
            ).alias("right"),
        )
        .agg(
            F.sum("trained").alias("training_names"),
            test_count.alias("held_out_names"),
            F.try_divide(F.sum("right"), test_count).alias("accuracy"),
            F.try_divide(F.max_by("tested", "trained"), test_count).alias(
                "baseline_accuracy"
            ),
        )
    )
