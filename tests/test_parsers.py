"""Tests for the strict and tolerant parsers. All payloads, valid or malformed, are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from biotally import schemas
from biotally.feeds import TAXON_ALIASES
from biotally.operators import ingest
from tests.helpers import (
    at,
    make_df,
    make_message,
    make_messages_df,
    collect_sorted_rows,
)

DROPPED = None
LONG_DIGIT_STRING = "7" * 1_001

# Each case is (payload, expected strict output, expected tolerant output).
CASES = [
    (
        '{"dwc:kingdom":"Plantae","dwc:scientificName":"Quercus alba"}',
        ("plantae", "quercus alba"),
        ("plantae", "quercus alba"),
    ),
    (
        '{"kingdom":"Animalia","scientificName":"Gadus morhua"}',
        ("animalia", None),
        ("animalia", "gadus morhua"),
    ),
    (
        '{"kingdom":" FUNGI ","scientificname":" Amanita  muscaria "}',
        ("fungi", "amanita  muscaria"),
        ("fungi", "amanita  muscaria"),
    ),
    (
        '{"kingdom":"Fungi","dwc:kingdom":"Plantae"}',
        ("plantae", None),
        ("plantae", None),
    ),
    ('{"dwc:kingdom":"","kingdom":"Fungi"}', ("", None), ("fungi", None)),
    ('{"dwc:kingdom":null,"kingdom":"Fungi"}', ("fungi", None), ("fungi", None)),
    ('{"kingdom":"None","scientificname":"NaN"}', ("none", "nan"), DROPPED),
    (
        '{"TAXONKINGDOM":"Plantae","canonicalName":"Poa annua"}',
        DROPPED,
        ("plantae", "poa annua"),
    ),
    ('{"data":{"kingdom":"Fungi","species":"Boletus"}}', DROPPED, ("fungi", "boletus")),
    (
        '{"species":"Outer","data":{"kingdom":"Fungi","dwc:scientificName":"Inner"}}',
        DROPPED,
        ("fungi", "outer"),
    ),
    ('{"Data":{"kingdom":"Fungi"}}', DROPPED, DROPPED),
    ('{"data" :{"kingdom":"Fungi"},"Data":null}', DROPPED, ("fungi", None)),
    (r'{"d\u0061ta":{"\u004bingdom":"Fungi","depth":NaN}}', DROPPED, ("fungi", None)),
    ('{"kingdom":"data"}', ("data", None), ("data", None)),
    (r'"{\"kingdom\":\"Fungi\"}"', DROPPED, DROPPED),
    (r'{"data":"{\"kingdom\":\"Fungi\"}"}', DROPPED, DROPPED),
    ('{"data":{"data":{"kingdom":"Fungi"}}}', DROPPED, DROPPED),
    ('{"data":[{"kingdom":"Fungi"}]}', DROPPED, DROPPED),
    ('{"kingdom":"Fungi","data":[1]}', ("fungi", None), ("fungi", None)),
    ('{"kingdom":"Plantae","KINGDOM":"Fungi"}', ("plantae", None), ("fungi", None)),
    ('{"kingdom":"Plantae","KINGDOM":null}', ("plantae", None), DROPPED),
    ('{"kingdom":"Plantae","kingdom":"Fungi"}', ("fungi", None), ("fungi", None)),
    (r'{"\u004bingdom":"\u00c9"}', DROPPED, ("\xe9", None)),
    (r'{"kingdom":"\tPlantae\u00a0"}', ("\tplantae\xa0", None), ("plantae", None)),
    ('{"kingdom":0,"scientificname":false}', ("0", "false"), ("0", "false")),
    ('{"depth":NaN,"kingdom":"Chromista"}', ("chromista", None), ("chromista", None)),
    ('{"taxonKingdom":NaN,"taxon_kingdom":"Fungi"}', DROPPED, ("fungi", None)),
    (' \n{"kingdom":"Fungi"}\r\n', ("fungi", None), ("fungi", None)),
    ("{'kingdom':'Fungi'}", ("fungi", None), DROPPED),
    ('[{"kingdom":"Fungi"}]', DROPPED, DROPPED),
    ('{"kingdom":"Fungi"} junk', DROPPED, DROPPED),
    ('{"kingdom":"Fungi"},{"kingdom":"Fungi"}', DROPPED, DROPPED),
    ('{"kingdom":"Fungi"}]}', DROPPED, DROPPED),
    ('{"kingdom":"Fungi","species":"Bol', DROPPED, DROPPED),
    ('{"kingdom":"Fungi","place":{"depth":tru},"id":1}', DROPPED, DROPPED),
    ('{"kingdom":"Fungi",}', DROPPED, DROPPED),
    ('{"kingdom":"Fungi","marine":True}', DROPPED, DROPPED),
    ('{"kingdom":"Fungi","a":null,"b":[true,NULL]}', DROPPED, DROPPED),
    ('{"kingdom":"True Fungi","marine":false}', *[("true fungi", None)] * 2),
    ('{"kingdom":"Fungi","depth":nan}', DROPPED, DROPPED),
    (r'{"kingdom":"Fungi","note":"\N"}', DROPPED, DROPPED),
    ('{"depth":-Infinity,"KINGDOM":"Fungi"}', DROPPED, ("fungi", None)),
    (b'{"kingdom":"Fungi","note":"\xff"}', DROPPED, DROPPED),
    ('{"kingdom":"Fungi"}],"ended":true}<html>', DROPPED, DROPPED),
    ('{"kingdom":"Fungi"},null],"more":[1', DROPPED, DROPPED),
    ('{}],"values":[{"kingdom":"Fungi"}', DROPPED, DROPPED),
    (r'{"kingdom":"a\tΣ","scientificname":"\u0391Σ"}', ("a\tσ", "ας"), ("a\tσ", "ας")),
    (r'{"kingdom":"A\nana Infinity","depth":NaN}', *[("a\nana infinity", None)] * 2),
    (r'{"kingdom":"\\u004B","\u0053PECIES":"x"}', (r"\u004b", None), (r"\u004b", "x")),
    (r'{"WRAPPED RECORD":{"kingdom":"a"},"\u0001":{"kingdom":"b"}}', DROPPED, DROPPED),
    (
        f'{{"id":-{LONG_DIGIT_STRING}.5e3,"kingdom":"a {LONG_DIGIT_STRING}"}}',
        *[(f"a {LONG_DIGIT_STRING}", None)] * 2,
    ),
    (
        f'{{"id":[1,{LONG_DIGIT_STRING}],"kingdom":{LONG_DIGIT_STRING}}}',
        (LONG_DIGIT_STRING, None),
        (LONG_DIGIT_STRING, None),
    ),
    (f'{{"id":0{LONG_DIGIT_STRING},"kingdom":"a"}}', DROPPED, DROPPED),
    (f'{{{LONG_DIGIT_STRING}:1,"kingdom":"a"}}', DROPPED, DROPPED),
    (r'{"kingdom":"\"NaN\""}', ('"nan"', None), ('"nan"', None)),
    ("not json", DROPPED, DROPPED),
    ("null", DROPPED, DROPPED),
    ("", DROPPED, DROPPED),
    (None, DROPPED, DROPPED),
]


def parse_payloads(spark, parser, payloads):
    fields_by_timestamp = {
        row[1]: row[2:]
        for row in collect_sorted_rows(parser(make_messages_df(spark, payloads)))
    }
    return [fields_by_timestamp.get(at(index)) for index in range(len(payloads))]


@pytest.mark.parametrize(
    "parser, column", [(ingest.ingest_strict, 1), (ingest.ingest_tolerant, 2)]
)
def test_parses_known_payloads(spark, parser, column):
    payloads = [case[0] for case in CASES]
    expected = [(case[0], case[column]) for case in CASES]
    assert list(zip(payloads, parse_payloads(spark, parser, payloads))) == expected


def test_tolerant_parser_matches_brute_force_on_random_records(spark):
    rng = random.Random(7)
    aliases = [
        alias for field_aliases in TAXON_ALIASES.values() for alias in field_aliases
    ]
    sample_values = [
        "Aa",
        " b\u3000",
        "\xc9\xdf",
        "",
        "NULL",
        " nan",
        None,
        0,
        -7,
        True,
        float("nan"),
    ]

    def make_random_record(depth):
        keys = [
            rng.choice([str.lower, str.upper, str.title])(key) for key in aliases * 2
        ]
        record = {
            key: rng.choice(sample_values) for key in rng.sample(keys, rng.randrange(6))
        }
        if depth and rng.random() < 0.6:
            record[rng.choice(["data", "data", "Data"])] = make_random_record(depth - 1)
        return record

    def find_field_value(record, field_aliases):
        alias_matches = (
            [value for key, value in level.items() if key.lower() == alias]
            for level in (record, record.get("data", {}))
            for alias in field_aliases
        )
        candidates = (
            str(values[-1]).strip().lower() for values in alias_matches if values
        )
        return next(
            (text for text in candidates if text not in ("", "null", "none", "nan")),
            None,
        )

    records = [make_random_record(2) for _ in range(3_000)]
    fields = (
        tuple(
            find_field_value(record, field_aliases)
            for field_aliases in TAXON_ALIASES.values()
        )
        for record in records
    )
    expected = [pair if any(pair) else None for pair in fields]
    assert parse_payloads(spark, ingest.ingest_tolerant, records) == expected


def test_object_detection_matches_python_json_on_fuzzed_payloads(spark):
    rng = random.Random(9)
    valid_json = json.dumps(
        {"Kingdom": "A\xe9\n", "n": [1.5e30, None, True], "species": {"data": {}}}
    )
    tokens = [*'{}[]",:\\ \tNTUEe0-.', "null", "NaN", "\N{KELVIN SIGN}", ""]

    def make_fuzzed_payload():
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text))
            token = rng.choice([rng.choice(tokens), text[index].swapcase()])
            text = text[:index] + token + text[index + rng.randrange(2) :]
        return text

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    payloads = [make_fuzzed_payload() for _ in range(20_000)]
    parsed_df = ingest.extract_fields(
        ingest.decode_messages(make_messages_df(spark, payloads))
    )
    actual = collect_sorted_rows(parsed_df.select("text", "is_object"))
    assert [
        text for text, is_object in actual if is_object != is_json_object(text)
    ] == []


def test_fields_aliases_and_nested_key_are_configurable(spark):
    payloads = [
        {"Land": " QS "},
        {"the.record": {"COUNTRY": "QZ"}},
        {"data": {"country": "QY"}},
    ]
    decoded_df = ingest.decode_messages(make_messages_df(spark, payloads))
    result_df = ingest.extract_fields(
        decoded_df, {"place": ["Country", "land"]}, nested="the.record"
    )
    assert collect_sorted_rows(result_df.select("message_id", "place")) == [
        (0, "qs"),
        (1, "qz"),
        (2, None),
    ]


def test_assigns_rejection_reason_to_each_rejected_message(spark):
    expected_reasons = {
        None: "empty",
        b"": "empty",
        b" ": "malformed",
        b"\xff\xfe": "malformed",
        b'{"a":': "malformed",
        b"{'a':1}": "malformed",
        b"{} {}": "malformed",
        b"1,2": "malformed",
        b'{"species":"x"}],"ended":true}': "malformed",
        b'1,2],"more":[3': "malformed",
        b"null": "not_object",
        b"[{}]": "not_object",
        b'""': "not_object",
        b"NaN": "not_object",
        b"{}": "unidentified",
        b'{"kingdom":"none"}': "unidentified",
        b'{"species":"x"}': None,
    }
    result_df = ingest.with_rejection_reason(
        make_messages_df(spark, list(expected_reasons))
    )
    assert (
        dict(collect_sorted_rows(result_df.select("value", "reason")))
        == expected_reasons
    )


def test_record_id_must_be_non_empty_string_or_integer(spark):
    valid_ids = ["a", " A ", "true", "1.5", "null", "{}", '"', 0, -3, 10**30]
    invalid_ids = ["", None, True, 1.5, 2.0, 1e30, float("nan"), [1], {"a": 1}]
    payloads = [{"key": value} for value in valid_ids + invalid_ids] + [
        {"Key": 1},
        {"id": 1},
        '{"key":1',
    ]
    decoded_df = ingest.decode_messages(make_messages_df(spark, payloads))
    expected = [str(value) for value in valid_ids] + [None] * (len(invalid_ids) + 3)
    actual = collect_sorted_rows(
        ingest.with_record_id(decoded_df).select("message_id", "record_id")
    )
    assert [record_id for _, record_id in actual] == expected


def test_record_id_uses_feed_specific_key(spark):
    payload = {"dwc:occurrenceID": "i", "key": 1, "id": "o"}
    messages = [
        make_message(0, payload, topic) for topic in ("idigbio", "gbif", "obis", "GBIF")
    ]
    decoded_df = ingest.decode_messages(make_df(spark, messages, schemas.MESSAGES))
    actual = dict(
        collect_sorted_rows(
            ingest.with_record_id(decoded_df).select("source", "record_id")
        )
    )
    assert actual == {"idigbio": "i", "gbif": "1", "obis": "o", "GBIF": None}


def test_extracts_fields_after_multi_megabyte_string(spark):
    payload = {"remarks": 'x\\"' * 1_000_000, "key": "true", "species": "Last"}
    parsed_df = ingest.extract_fields(
        ingest.decode_messages(make_messages_df(spark, [payload]))
    )
    result_df = ingest.with_record_id(parsed_df).select("scientific_name", "record_id")
    assert collect_sorted_rows(result_df) == [("last", "true")]


def test_extracts_field_from_record_with_very_long_string_nan_and_unicode(spark):
    record = {
        "catalogNumber": "\xe9",
        "depth": float("nan"),
        "note": "@",
        "Species": "Last",
    }
    large_payload = F.replace(
        F.col("value").cast("string"), F.lit("@"), F.repeat("topic", 5_250_000)
    )
    messages_df = make_messages_df(spark, [record, {"data": record}]).repartition(1)
    result_df = ingest.ingest_tolerant(
        messages_df.withColumn("value", large_payload.cast("binary"))
    )
    assert collect_sorted_rows(result_df.select("scientific_name")) == [("last",)] * 2


def test_encode_occurrences_preserves_null_fields(spark):
    occurrences_df = make_df(
        spark, [("obis", None, None, 'a "b"\n')], schemas.OCCURRENCES
    )
    encoded_df = ingest.encode_occurrences(occurrences_df).select(
        F.col("value").cast("string")
    )
    assert json.loads(encoded_df.first().value) == {
        "kingdom": None,
        "scientific_name": 'a "b"\n',
    }
