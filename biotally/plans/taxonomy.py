"""Jobs that resolve raw names to taxa, covering spelling variants, synonyms and kingdoms."""

import json
import logging

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession

from biotally.operators import classifier, kingdoms, spellings, taxonomy
from biotally.sources.tables import Tables
from biotally.storage import FileSystem, materialize, resolve_output_folder, save_table

logger = logging.getLogger(__name__)


def binomial_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the name variants of each binomial (genus and epithet)."""
    return spellings.binomial_groups(Tables(spark, data_dir).read("occurrences"))


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names that differ by typos and suggest each cluster's most frequent spelling."""
    return spellings.cluster_name_variants(Tables(spark, data_dir).read("occurrences"))


def synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names that are linked through the accepted names reported by the feeds."""
    return taxonomy.group_synonyms(Tables(spark, data_dir).read("feed_messages"))


def accepted_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each synonym transitively to its final accepted name, flagging cycles."""
    return taxonomy.resolve_accepted_names(
        Tables(spark, data_dir).read("feed_messages")
    )


def resolved_species_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct species per window and source after name resolution.

    Resolves authorship, ranks, hybrid parent order, misspellings and synonyms. The mapping for
    every name is saved to the ``species_dictionary`` table so a taxonomist can review it.
    """
    tables = Tables(spark, data_dir)
    occurrences = tables.read("occurrences")
    path = f"{resolve_output_folder(spark, output_dir)}/species_dictionary"
    dictionary = taxonomy.build_species_dictionary(
        occurrences, tables.read("feed_messages")
    )
    return taxonomy.resolved_species_counts(occurrences, save_table(dictionary, path))


def kingdom_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's total record count with the sum of its three reported kingdoms."""
    return kingdoms.kingdom_breakdown(Tables(spark, data_dir).read("occurrences"))


def kingdom_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names whose records have conflicting kingdoms."""
    return kingdoms.kingdom_conflicts(Tables(spark, data_dir).read("occurrences"))


def kingdom_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier that predicts the kingdom from a name, then score every name.

    Accuracy on the held-out names is logged and saved as ``metrics.json`` alongside the model.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/kingdom_classifier"
    names = materialize(
        classifier.label_names(Tables(spark, data_dir).read("occurrences"))
    )
    classifier.train(names).write().overwrite().save(f"{folder}/model")
    model = NaiveBayesModel.load(f"{folder}/model")
    predictions = save_table(classifier.predict(names, model), f"{folder}/predictions")
    metrics = json.dumps(classifier.evaluate(predictions).first().asDict())
    FileSystem(spark, folder).write_text(f"{folder}/metrics.json", metrics + "\n")
    logger.info("Kingdom classifier: %s", metrics)
    return predictions
