"""Parsing and normalization of scientific names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from biotally.functions.arrays import let
from biotally.functions.text import full_match, split_words

HYBRID_SIGN = "\N{MULTIPLICATION SIGN}"

# Qualifiers used in place of an epithet when the species is unknown or uncertain.
OPEN_NOMENCLATURE = ("aff", "cf", "indet", "nr", "sp", "spp")


def binomial(name: Column) -> Column:
    """Return the first two words, lowercased, if both are ASCII letters and the name is not a hybrid."""

    def extract_binomial(words: Column) -> Column:
        candidate = F.array_join(F.slice(words, 1, 2), " ")
        is_valid = full_match(candidate, "[a-z]{2,} [a-z]{2,}") & ~F.array_contains(
            words, HYBRID_SIGN
        )
        return F.when(is_valid, candidate)

    return let(split_words(F.lower(name)), extract_binomial)


def species_key(name: Column) -> Column:
    """Return a normalized species key, or null if the name has no species (e.g. genus only).

    Case and whitespace are normalized. Subgenus, authors, infraspecific ranks and the sign of a
    named hybrid are dropped. The parents in a hybrid formula are sorted alphabetically, so the key
    does not depend on their input order.
    """
    qualifiers = "|".join(OPEN_NOMENCLATURE)
    epithet_pattern = rf"(?!(?:{qualifiers})\b)\p{{L}}[\p{{L}}-]++(?= |\z)"
    species_pattern = rf"\A(\p{{L}}{{2,}}+) (?:\(\p{{L}}++\) )?({epithet_pattern}).*"
    named_hybrid_pattern = rf"\A(?:{HYBRID_SIGN} ?)?(\p{{L}}++) (?:{HYBRID_SIGN} ?|x )?"

    def build_key(parts: Column) -> Column:
        genus = F.substring_index(parts[0], " ", 1)

        def normalize_parent(part: Column, index: Column) -> Column:
            # Parents after the first may abbreviate the genus to its initial or omit it.
            epithet = F.regexp_extract(
                part, rf"\A(?:\p{{L}}\. ?|(?=\S++\z))({epithet_pattern})", 1
            )
            return F.when(
                part.rlike(species_pattern),
                F.regexp_replace(part, species_pattern, "$1 $2"),
            ).when((index > 0) & (epithet != ""), F.concat_ws(" ", genus, epithet))

        parents = F.array_sort(
            F.array_distinct(F.array_compact(F.transform(parts, normalize_parent)))
        )
        return F.when(
            parts[0].rlike(species_pattern), F.array_join(parents, f" {HYBRID_SIGN} ")
        )

    normalized = F.regexp_replace(
        F.array_join(split_words(F.lower(name)), " "), named_hybrid_pattern, "$1 "
    )
    return let(F.split(normalized, f" [{HYBRID_SIGN}x] "), build_key)
