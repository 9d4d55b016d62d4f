"""Tests for spelling variants, synonyms and species resolution, using synthetic names and typos."""

import itertools
import random
from collections import Counter

from biotally import schemas
from biotally.operators import spellings, taxonomy
from biotally.plans.taxonomy import resolved_species_counts
from tests.helpers import (
    append_rows,
    at,
    find_connected_components,
    make_df,
    make_messages_df,
    sort_rows,
    collect_sorted_rows,
    query_sorted_rows,
)


def make_occurrences(names):
    return [("gbif", at(0), None, name) for name in names]


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_variant_clusters_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(11)
    alphabet = "aab \xe9\U0001f344"
    lengths = (11, 12, 13, 16, 17, 36, 64, 1_100)
    names = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    names.append("a" * 14)
    for _ in range(260):
        name = rng.choice(names)
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.choice([0, len(name) - 1, len(name), rng.randrange(len(name))])
            name = (
                name[:index]
                + rng.choice(["", *alphabet])
                + name[index + rng.randrange(2) :]
            )
        names.append(name)

    counts = Counter(name for name in names if len(name) >= 12)
    candidate_pairs = (
        (a, b) for a, b in itertools.combinations(counts, 2) if abs(len(a) - len(b)) < 2
    )
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda variant: (-counts[variant], variant)),
            len(cluster),
        )
        for cluster in find_connected_components(
            pair for pair in candidate_pairs if is_one_edit_apart(*pair)
        )
        for name in cluster
    ]
    occurrences_df = make_df(
        spark, make_occurrences([*names, None, ""]), schemas.OCCURRENCES
    )
    assert collect_sorted_rows(
        spellings.cluster_name_variants(occurrences_df)
    ) == sort_rows(expected)


def test_single_edit_link_count_is_linear_in_clique_size(spark):
    name_counts = [
        (f"examplus {chr(0x4E00 + index)}testi", 1) for index in range(2_000)
    ]
    name_counts_df = make_df(
        spark, name_counts, "scientific_name string, record_count long"
    )
    assert (
        spellings.find_single_edit_links(name_counts_df).count() == len(name_counts) - 1
    )


def test_synonym_link_requires_two_distinct_valid_strings(spark):
    accepted_name_field = {"acceptedScientificName": " B\xa0"}
    payloads = [
        {"scientificName": "A", **accepted_name_field},
        {
            "dwc:scientificName": 7,
            "scientificName": None,
            "scientificname": "a",
            **accepted_name_field,
        },
        {"scientificName": "7", **accepted_name_field},
        {"scientificName": 7, **accepted_name_field},
        {"dwc:scientificName": "", "scientificName": "a", **accepted_name_field},
        {"scientificName": "b", **accepted_name_field},
        {"SCIENTIFICNAME": "a", **accepted_name_field},
        {"scientificName": "a", "acceptedScientificName": True},
        {"scientificName": "a", "acceptedScientificName": "None"},
        '{"scientificName": "a", "acceptedScientificName": "c", "cut": "\\"',
        None,
    ]
    assert collect_sorted_rows(
        taxonomy.extract_synonym_links(make_messages_df(spark, payloads))
    ) == [("7", "b", 1), ("a", "b", 2)]


def test_all_variant_types_resolve_to_accepted_species(spark, tmp_path):
    hybrid = "examplus primus \xd7 examplus secundus"
    expected_species = {
        "examplus primus": "examplus primus",
        "Examplus  primus (Author, 1900)\t": "examplus primus",
        "examplus primus var. minor": "examplus primus",
        "examplus primmus": "examplus primus",
        "antiquus primus": "examplus primus",
        "vetustus primus author, 1800": "examplus primus",
        "vetustus prinus": "examplus primus",
        "examplus primis": "examplus primis",
        "examplus prinus": "examplus prinus",
        "examplus secundus \xd7 examplus primus": hybrid,
        hybrid: hybrid,
        "circulus alpha": "circulus alpha",
        "circulus omega": "circulus alpha",
        "examplus sp.": None,
        "examplus": None,
    }
    frequent_names = [
        "examplus primus",
        "examplus prinus",
        "vetustus primus author, 1800",
    ] * 6
    append_rows(
        spark,
        tmp_path,
        "occurrences",
        make_occurrences([*expected_species, *frequent_names, None]),
    )
    synonym_links = [
        ("Vetustus primus", "Antiquus primus Author"),
        ("Antiquus primus", "Examplus primus"),
        ("Alienus primis", "Examplus primis"),
        ("Circulus alpha", "Circulus omega"),
        ("Circulus omega", "Circulus alpha"),
    ]
    payloads = [
        {"scientificName": a, "acceptedScientificName": b} for a, b in synonym_links
    ]
    append_rows(spark, tmp_path, "feed_messages", make_messages_df(spark, payloads))

    counts_df = resolved_species_counts(spark, str(tmp_path), f"{tmp_path}/out")
    dictionary_df = spark.read.parquet(f"{tmp_path}/out/species_dictionary")
    assert (
        dict(
            collect_sorted_rows(
                dictionary_df.select("scientific_name", "accepted_species")
            )
        )
        == expected_species
    )
    assert collect_sorted_rows(counts_df) == [(at(0), "gbif", 34, 3, 15, 5)]


def test_species_resolution_preserves_record_counts_and_only_merges_names(
    spark, data_dir
):
    counts = collect_sorted_rows(resolved_species_counts(spark, data_dir))
    reference_sql = """
        SELECT time_bucket(INTERVAL 2 MINUTE, make_timestamp(epoch_us(timestamp))), source,
            count(*), count(DISTINCT scientific_name)
        FROM occurrences WHERE source IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
    """
    assert [(*row[:3], row[4]) for row in counts] == query_sorted_rows(
        data_dir, reference_sql
    )
    assert all(species_count <= name_count for *_, name_count, species_count in counts)
    assert sum(row[5] for row in counts) < sum(row[4] for row in counts)
