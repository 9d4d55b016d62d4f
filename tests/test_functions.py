"""Tests comparing column expressions with plain Python. Malformed lines and names are synthetic."""

import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from biotally.functions import counters, names, text, times
from tests.helpers import make_df, collect_sorted_rows, parse_utc

EDGE_CASE_CHARS = text.WHITE_SPACE + "\u200b\ufeffNnAaUuLl\xc9\u0141"


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = make_df(spark, list(enumerate(values)), f"index int, value {data_type}")
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("index", column_fn(F.col("value")))
        )
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=6), min_size=50))
def test_text_cleaning_and_splitting_match_python(spark, values):
    cleaned = [value.strip().lower() for value in values]
    expected = [None if value in text.NULL_PLACEHOLDERS else value for value in cleaned]
    assert apply_column_function(spark, text.scrub_text, values) == expected
    assert apply_column_function(spark, text.scrub_text, expected) == expected
    assert apply_column_function(spark, text.split_words, values) == [
        value.split() or [""] for value in values
    ]


def test_splits_lines_on_lf_or_crlf_only(spark):
    assert apply_column_function(
        spark, text.split_lines, ["a\r\n\r\nb\n\nc\rd\r", "", None]
    ) == [
        ["a", "b", "c\rd\r"],
        [],
        None,
    ]


@pytest.mark.parametrize(
    "label",
    [
        "2025-03-30 02:30:00",
        "2025-10-26 00:30:59",
        "2025-10-26 01:30:59",
        "1969-12-31 23:59:59",
    ],
)
def test_time_functions_use_utc_across_dst_transitions(spark, label):
    timestamps = [parse_utc(f"{label}.999999")]

    def evaluate(column_fn):
        return apply_column_function(spark, column_fn, timestamps, "timestamp")[0]

    assert evaluate(times.label_datetime) == label
    assert evaluate(times.label_clock) == label[11:16]
    assert evaluate(times.utc_date) == parse_utc(label).date()
    assert evaluate(lambda col: times.floor_time(col, times.DAY_SECONDS)) == parse_utc(
        label[:10]
    )
    assert apply_column_function(spark, times.parse_datetime, [label]) == [
        parse_utc(label)
    ]


def test_parses_cpu_counter_lines(spark):
    max_ticks = "9" * 15
    expected = {
        "cpu  100 0 100 700 100 0 0 0 0 0": (800, 1000),
        " \tcpu\t1 2\xa03 4 05\n": (9, 15),
        "7 1 1 1 1 1": (2, 5),
        f"cpu 0 0 0 {max_ticks} {max_ticks}": (2 * int(max_ticks), 2 * int(max_ticks)),
        "cpu" + " 1" * 20_000: (2, 20_000),
        "cpu" + f" {max_ticks}" * 20_000: (2 * int(max_ticks), 20_000 * int(max_ticks)),
        f"cpu 0 0 0 0 {max_ticks}9": None,
        "cpu 1 2 3 4": None,
        "1 2 3 4 5": None,
        "cpu 1 2 3 4 5 x": None,
        "cpu 1 2 3 -4 5": None,
        "cpu 1 2 3 4 \u0665": None,
        "": None,
        None: None,
    }
    parsed = apply_column_function(spark, counters.parse_counters, list(expected))
    assert [ticks and (ticks["idle"], ticks["total"]) for ticks in parsed] == list(
        expected.values()
    )


def test_busy_percent_is_exact_for_rounding_ties_and_large_deltas(spark):
    rng = random.Random(3)
    deltas = [
        (idle, total)
        for total in (800, -800, 4_000, 20_000)
        for idle in range(-50, 900)
    ]
    deltas += [(0, 0), (5, 0), (10**15, 1), (-(10**15), 3)]
    for scale in (1, 10**5, 22_517_997, 22_517_999, 10**11):
        deltas += [(19_465 * scale + offset, 20_000 * scale) for offset in (-1, 0, 1)]
    for _ in range(2_000):
        bound = 10 ** rng.randrange(1, 17)
        deltas.append((rng.randint(-bound, bound), rng.randint(-bound, bound)))

    actual = apply_column_function(
        spark,
        lambda pair: counters.busy_percent(pair[0], pair[1]),
        deltas,
        "array<long>",
    )
    assert actual == [
        float(round(100 * (1 - Fraction(idle, total)), 2)) if total else 0.0
        for idle, total in deltas
    ]


def test_extracts_binomial_names(spark):
    expected = {
        " Poa\xa0 ANNUA L.\n": "poa annua",
        "poa annua var. minor": "poa annua",
        "poa sp.": None,
        "poa": None,
        "p annua": None,
        "po\xeb annua": None,
        "poa annua \xd7 poa alpina": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            zip(expected, apply_column_function(spark, names.binomial, list(expected)))
        )
        == expected
    )


def test_normalizes_names_to_species_keys(spark):
    expected = {
        " Poa\xa0 ANNUA (L., 1753)\n": "poa annua",
        "poa annua subsp. minor": "poa annua",
        "aedes (stegomyia) aegypti": "aedes aegypti",
        "capsella bursa-pastoris": "capsella bursa-pastoris",
        "iso\xebtes lacustris": "iso\xebtes lacustris",
        "mentha \xd7 piperita l.": "mentha piperita",
        "mentha \xd7piperita": "mentha piperita",
        "\xd7 triticosecale rimpaui": "triticosecale rimpaui",
        "poa xerica": "poa xerica",
        "poa annua l. \xd7 poa alpina": "poa alpina \xd7 poa annua",
        "poa alpina x p. annua": "poa alpina \xd7 poa annua",
        "poa annua \xd7 alpina": "poa alpina \xd7 poa annua",
        "poa sp.": None,
        "poa sp": None,
        "poa cf. annua": None,
        "poa linnaeus, 1753": None,
        "poa": None,
        "null": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            zip(
                expected,
                apply_column_function(spark, names.species_key, list(expected)),
            )
        )
        == expected
    )
