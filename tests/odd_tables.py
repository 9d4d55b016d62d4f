"""Small synthetic tables with many ties, boundary values, duplicates, nulls and malformed records."""

import json
import random
from datetime import timedelta

from tests.helpers import append_rows, parse_utc

# Timestamps cross midnight UTC and reach the daylight saving gap in the test session's time zone.
START = parse_utc("2025-03-29 23:30:00")

SOURCES = ["gbif", "gbif", "gbif", "obis", "obis", "idigbio", "GBIF", ""]
KINGDOMS = [
    *["animalia"] * 2,
    "plantae",
    "fungi",
    "Fungi",
    "fungi\xa0",
    "",
    "null",
    " NaN",
    None,
]
NAMES = [
    *["examplus communis"] * 8,
    *(
        f"examplus rarus{end}"
        for end in ("", "a", "b", "ab", " ", "\n", " auct., 1900")
    ),
    "examplus rarus\N{MUSHROOM}",
    *(f"genus{letter} species" for letter in "abcdef"),
    "EXAMPLUS\xa0 rarus",
    "examplus rarus\N{HALFWIDTH WHITE CIRCLE}",
    "examplus sp.",
    "examplus a \xd7 examplus b",
    'a, "b"\r\n',
    "12",
    "",
    "none",
    "\x1c",
    None,
]
PERCENTS = [*["90", "95.5", "100.0"] * 3, "100.01", "89.99", "-1", "0", "nan"]


class EdgeCaseTables:
    def __init__(self, seed):
        self.chance = random.Random(seed)

    def pick(self, *choices):
        return self.chance.choice(choices)

    def instant(self):
        window_index = int(self.chance.triangular(0, 40, 12)) + self.pick(
            0, 0, 0, 70, 1_440
        )
        offset_micros = self.pick(0, 0, 1, 60_000_000, 119_999_999)
        return START + timedelta(minutes=2 * window_index, microseconds=offset_micros)

    def damaged(self, text):
        return self.pick(*[text] * 16, text[: len(text) // 2], text + "x", "")

    def occurrences(self):
        for _ in range(900):
            timestamp = self.pick(*[self.instant()] * 20, None)
            row = (
                self.pick(*SOURCES, None),
                timestamp,
                self.pick(*KINGDOMS),
                self.pick(*NAMES),
            )
            yield from [row] * self.pick(1, 1, 2)
        yield ("timeless", None, None, "no kingdom at all")

    def record(self, depth=1):
        names = [*NAMES, 12, True]
        ids = [*range(25), "7", "A", "", None, True]
        field_choices = {
            **dict.fromkeys(["id", "key", "dwc:occurrenceID"], ids),
            **dict.fromkeys(["kingdom", "Kingdom", "dwc:kingdom"], [*KINGDOMS, 0]),
            **dict.fromkeys(
                ["scientificName", "scientificname", "dwc:scientificName"], names
            ),
            "acceptedScientificName": [*names, "terminus acceptus"],
            "taxonKingdom": [float("nan"), "Plantae"],
            "eventDate": [
                "2020-02-03",
                "2020-02-03T10:00",
                "0000-00-00",
                "199",
                1987,
                None,
            ],
            "decimalLatitude": [90, 90, "90.0", -0.5, 91, "north"],
            "decimalLongitude": [180, 180, -180.0, None],
        }
        keys = self.chance.sample(list(field_choices), self.pick(0, 3, 6, 10, 14, 14))
        record = {key: self.pick(*field_choices[key]) for key in keys}
        if depth and self.chance.random() < 0.3:
            nested = self.record(0)
            record[self.pick("data", "data", "Data")] = self.pick(
                nested, nested, json.dumps(nested)
            )
        return record

    def feed_messages(self):
        for message_id in self.chance.sample(range(-1_000, 300_000), 700):
            text = json.dumps(self.record(), ensure_ascii=self.pick(True, False))
            invalid_payloads = [
                None,
                b"\xff",
                b"null",
                b"[{}]",
                b"{'kingdom': 'Fungi'}",
            ]
            payload = self.pick(*[self.damaged(text).encode()] * 40, *invalid_payloads)
            yield (
                message_id,
                self.pick(*SOURCES),
                self.pick(0, 0, 1),
                self.instant(),
                payload,
            )

    def feed_pages(self):
        for request_id in self.chance.sample(range(300_000), 250):
            source = self.pick(*SOURCES)
            records = [
                self.record(0) | {"taxonKingdom": None}
                for _ in range(self.pick(0, 1, 4))
            ]
            for record in records[1:]:
                record["key"] = self.chance.randrange(60)
            records = [self.pick(*[record] * 6, {}, None) for record in records]
            idigbio_response = {"items": [{"data": record} for record in records]}
            response = idigbio_response if source == "idigbio" else {"results": records}
            text = json.dumps(self.pick(*[response] * 12, {}, {"results": None}, []))
            page = self.pick(-1, 0, 0, 1, 3, 719, 720)
            status = self.pick(*[200] * 6, 399, 400, None)
            body = self.pick(*[self.damaged(text)] * 20, None)
            yield (
                request_id,
                self.pick(1, 1, 2, 3),
                source,
                page,
                self.instant(),
                status,
                body,
            )

    def cpu_counters(self):
        for host, num_samples in {
            "hot": 400,
            "Hot": 40,
            "a b": 40,
            "single": 1,
        }.items():
            timestamp, ticks = START, [10**14] * 8
            for _ in range(num_samples):
                timestamp += timedelta(
                    seconds=self.pick(*[2] * 12, 5, 5.000001, 119, 3_600)
                )
                ticks = self.pick(
                    *[
                        [
                            max(0, tick + self.pick(0, 0, 1, 199, 400, -3))
                            for tick in ticks
                        ]
                    ]
                    * 20,
                    ticks,
                    [5] * 8,
                )
                line = self.damaged(
                    self.pick(" ", "\t").join(["", "cpu", *map(str, ticks), "\n"])
                )
                yield from [
                    (host, timestamp, self.pick(*[line] * 20, None))
                ] * self.pick(1, 1, 1, 3)
        yield ("silent", START, None)

    def text_file(self, header, lines):
        text = self.pick("\n", "\r\n").join([header, *map(self.damaged, lines)])
        return self.pick(*[text + self.pick("", "\n", "\r")] * 12, header, "", None)

    def cpu_log_files(self):
        hosts = [*"abcdefgh", "a_cpu.csv", ""]
        for file_name in [
            *(f"{host}_cpu.csv" for host in hosts),
            "a_CPU.CSV",
            "a_cpu.csv.bak",
        ]:
            timestamp = START + timedelta(minutes=27)
            lines = ["2025-02-30 00:00:00,95"]
            for _ in range(150):
                timestamp += timedelta(seconds=self.pick(*[2] * 8, 0, -4, 10, 11, 60))
                percent = self.pick(*PERCENTS)
                lines.append(
                    f"{timestamp:%Y-%m-%d %H:%M:%S},{'36.12' if file_name[0] in 'gh' else percent}"
                )
            yield (file_name, self.text_file("timestamp,cpu_percent", lines))

    def report_files(self):
        final_columns = "source,plant_records,animal_records,fungi_records,unique_species,total_records"
        run_files = ["a.csv", "b.csv", "B.csv", "c.CSV"]
        folder_specs = {
            "source_counts": ("source,record_count", run_files),
            "kingdom_counts": ("plant_count,animal_count,fungi_count", run_files),
            "species_counts": ("species", run_files),
            "final": (
                final_columns,
                ["per_source_window_counts.csv", "gbif_table.csv", "obis_table.csv"],
            ),
        }
        column_choices = {
            "window_start": ["23:58", "23:58", "00:00", "24:00"],
            "window_end": ["00:02"],
            "source": SOURCES,
            "total_records": ["2", "3", "3"],
        }
        count_choices = [*["1"] * 25, "01", "4", "n/a", "", "9" * 16, "9" * 19]
        for site in "abcdefghij":
            for folder, (columns, file_names) in folder_specs.items():
                for file_name in self.chance.sample(file_names, self.pick(1, 2, 3, 3)):
                    header = f"window_start,window_end,{columns}".split(",")
                    header = self.pick(
                        *[header] * 6, header[::-1], header[1:], [*header, "more"]
                    )
                    lines = [
                        ",".join(
                            self.pick(*column_choices.get(column, count_choices))
                            for column in header
                        )
                        for _ in range(20)
                    ]
                    modified_at = START + timedelta(days=self.pick(0, 1))
                    yield (
                        site,
                        folder,
                        file_name,
                        modified_at,
                        self.text_file(",".join(header), lines),
                    )


def write_edge_case_tables(spark, output_dir, seed=1):
    """Write each edge-case table as three files, with rows in random order."""
    tables = EdgeCaseTables(seed)
    for generate_rows in (
        tables.occurrences,
        tables.feed_messages,
        tables.feed_pages,
        tables.cpu_counters,
        tables.cpu_log_files,
        tables.report_files,
    ):
        rows = list(generate_rows())
        tables.chance.shuffle(rows)
        for file_index in range(3):
            append_rows(spark, output_dir, generate_rows.__name__, rows[file_index::3])
