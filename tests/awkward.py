"""Synthetic tables with edge-case and malformed values, skewed towards one hot address.

Values are drawn from small pools so that keys, IDs, dates and prices collide frequently.
"""

import json
import random
from datetime import date

from deedbook.schema import ADDRESS_FIELDS, NAME_FIELDS, SALE_FIELDS
from deedbook.sources.documents import (
    ENVELOPE_JSON_FIELDS,
    PROPERTY_JSON_FIELDS,
    TRANSACTION_JSON_FIELDS,
)
from tests.builders import line, quoted, sale

_NFC_STREET = "\N{LATIN CAPITAL LETTER E WITH ACUTE}LM ROAD"
_NFD_STREET = "E\N{COMBINING ACUTE ACCENT}LM ROAD"

# Maps each field to (typical values, edge-case values).
_VALUE_POOLS = {
    "postcode": (
        ["B1 1AA", "B1 1AB", "B1 2CD", "B2 4EF", "B2 4EG", "CV1 5GH"],
        [
            "",
            " B1 1AA",
            "B11AA",
            "b1 1aa",
            "Z 1AA",
            "B,1 1AA",
            "B-1 1AA",
            "B1 1AA\n",
            '"B1 1AA"',
        ],
    ),
    "paon": (
        ["7", "8", "MILL COURT, 3", "MILL COURT 3"],
        ["", '"7"', "7\\", " 7", "9, " * 1000],
    ),
    "saon": (["", "", "FLAT 1"], ["Flat 1", "7", '"', 'THE "TOP" FLAT', ',"A",', "\t"]),
    "street": (
        ["ELM ROAD", "ELM ROAD", "ELM RAOD", "ELM ROADS"],
        [
            "",
            "Elm Road",
            "ELM  ROAD.",
            "ELM\xa0ROAD",
            _NFC_STREET,
            _NFD_STREET,
            "ELM RD",
            "E",
        ],
    ),
    "locality": (
        ["", "", "OLD TOWN"],
        [" ", "\N{HOUSE BUILDING}", "\N{FULLWIDTH TILDE}", "null"],
    ),
    "town_city": (
        ["BIRMINGHAM", "COVENTRY"],
        ["", "BIRMINGHAM, CENTRAL", "TWO\r\nLINES"],
    ),
    "district": (
        ["BIRMINGHAM", "BIRMINGHAM", "COVENTRY"],
        [
            "",
            "Birmingham",
            "BIRMINGHAM ",
            '"BIRMINGHAM"',
            "HULL, CITY OF",
            "007",
            "A/B=%2F" * 50,
        ],
    ),
    "county": (
        ["WEST MIDLANDS", "WEST MIDLANDS", "KENT"],
        ["", "__HIVE_DEFAULT_PARTITION__"],
    ),
    "ptype": (["T", "F", "D"], ["", "f", "X", "S", "O"]),
    "old_new": (["Y", "N"], ["", "y"]),
    "duration": (["F", "L"], ["", "U", "#"]),
    "ppd_cat": (["A", "B"], [""]),
    "record_stat": (["A", "A", "A", "A", "C", "D"], ["", "d", "A "]),
    "price": (
        [90_000, 100_000, 100_000, 125_001, 250_000, 410_000],
        [0, 1, -5, 500_000, 20_000, 9_000_000, 10**15],
    ),
}
_EDGE_CASE_DATES = [
    "",
    "2021-02-30 00:00",
    "01/02/2020",
    "1899-12-31",
    "2100-01-01",
    "2020-1-1 00:00",
]
_UNNUMBERED_IDS = ["B1", "", "B1-", "B1-" + "9" * 19]
_EDGE_CASE_IDS = [
    "-0001",
    "B1-9999",
    "B1-10000",
    "B1-00007",
    "B-1-0002",
    *_UNNUMBERED_IDS,
]
_EDGE_CASE_PRICES = [
    "",
    "12.5",
    " +42 ",
    "1e5",
    "9" * 19,
    "Price",
    "\t7",
    "\N{ARABIC-INDIC DIGIT ONE}",
]
_EDGE_CASE_JSON_PRICES = ["100", 100.0, None, 2**63, True, [1]]


class _TestDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, typical_values, edge_cases, edge_case_rate: float = 0.15):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical_values
        )

    def numbered(self, rows: list[dict], column: str = "seq") -> list[dict]:
        """Assign unique, non-contiguous sequence numbers, some negative, independent of row order."""
        positions = self.random.sample(range(-500, 5000), len(rows))
        return [{**row, column: position} for row, position in zip(rows, positions)]

    def sale(self, years=(2009, 2012, 2016, 2019, 2020, 2021, 2022)) -> dict:
        fields = {name: self.pick(*pools) for name, pools in _VALUE_POOLS.items()}
        sale_date = date(
            self.random.choice(years), self.random.choice((1, 2, 3, 11, 12)), 28
        )
        fields["date_tran"] = self.pick(
            [f"{sale_date} 00:00", str(sale_date)], _EDGE_CASE_DATES, 0.06
        )
        fields["tran_uid"] = self.pick(
            [f"{{{self.random.randrange(700)}}}"], ["", "{0}"], 0.06
        )
        rare_postcode = f"B1 {self.random.randrange(10)}Z{self.random.choice('ABCD')}"
        fields["postcode"] = self.pick([fields["postcode"]], [rare_postcode], 0.3)
        if self.random.random() < 1 / 3:
            fields |= {name: sale()[name] for name in NAME_FIELDS}
            fields["postcode"] = self.pick(["B1 1AA"], ["B1 1AB"])
        return fields

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows[:20], k=len(rows) // 10)

    def line(self, fields: dict) -> str:
        fields = {
            **fields,
            "price": self.pick([fields["price"]], _EDGE_CASE_PRICES, 0.06),
        }
        values = [str(fields[name]) for name in SALE_FIELDS]
        csv_line = ",".join(
            (
                quoted(value)
                if {",", '"'} & set(value)
                else self.pick([quoted(value)], [value])
            )
            for value in values
        )
        truncated = csv_line[: self.random.randrange(len(csv_line))]
        malformed = [
            "",
            "  ",
            truncated,
            csv_line + " ",
            csv_line + ',"X"',
            csv_line + "\t",
            " " + csv_line,
            "," * 15,
        ]
        return self.pick([csv_line], malformed, 0.1)

    def property_id(self) -> str:
        typical_id = f"{self.random.choice(['B1', 'B2', 'CV1'])}-{self.random.randrange(1, 45):04d}"
        return self.pick([typical_id], _EDGE_CASE_IDS)

    def members(self, fields: dict, json_keys: dict[str, str]) -> dict:
        fields = {
            **fields,
            "price": self.pick([fields["price"]], _EDGE_CASE_JSON_PRICES),
        }
        return {
            self.pick([key], [key.lower()], 0.03): self.pick(
                [fields[column]], [None], 0.03
            )
            for column, key in json_keys.items()
        }

    def json_line(self, document: dict) -> str:
        payload = json.dumps(document)
        malformed = [
            "",
            "{}",
            payload[:-1],
            payload[:30],
            payload + payload,
            f"[{payload}]",
            f" {payload} ",
            "7",
        ]
        return self.pick([payload], malformed)

    def envelope(self) -> str:
        fields = self.sale()
        key = ",".join(
            [*(fields[name] for name in NAME_FIELDS), fields["postcode"].split(" ")[0]]
        )
        return self.json_line(
            {"key": key, "value": self.members(fields, ENVELOPE_JSON_FIELDS)}
        )

    def document(self) -> str:
        json_keys = self.random.choice([PROPERTY_JSON_FIELDS, TRANSACTION_JSON_FIELDS])
        json_keys = self.pick(
            [json_keys], [PROPERTY_JSON_FIELDS | TRANSACTION_JSON_FIELDS]
        )
        return self.json_line(
            self.members({**self.sale(), "property_id": "B1-0001"}, json_keys)
        )


def tables(seed: int) -> dict[str, list[dict]]:
    generator = _TestDataGenerator(seed)
    records = [
        {
            name: generator.pick([value], [None], 0.03)
            for name, value in generator.sale().items()
        }
        for _ in range(600)
    ]
    history_rows = [{"raw_line": generator.line(generator.sale())} for _ in range(300)]
    postcode_variant_rows = [
        {
            "seq": 6000 + n,
            "raw_line": line(tran_uid=f"{{C{n}}}", paon="COTTAGE", postcode=postcode),
        }
        for n, postcode in enumerate(["", "B2 4EF", " B2 4EF"])
    ]
    monthly_rows = [
        {"raw_line": generator.line(generator.sale((2022, 2023)))} for _ in range(400)
    ]
    properties = [
        {
            "property_id": generator.property_id(),
            **{name: fields[name] for name in ADDRESS_FIELDS},
        }
        for fields in (generator.sale() for _ in range(160))
    ]
    transactions = [
        {
            **generator.sale(),
            "property_id": generator.pick(
                [generator.property_id()], ["B1-0001"], 1 / 3
            ),
        }
        for _ in range(700)
    ]
    sale_records = generator.numbered(generator.with_repeats(records))
    seqs = [row["seq"] for row in sale_records]
    return {
        "sale_records": sale_records,
        "history_lines": generator.numbered(generator.with_repeats(history_rows))
        + postcode_variant_rows,
        "monthly_lines": [
            {**row, "file_month": date(2023, generator.random.choice((1, 2, 4, 7)), 1)}
            for row in generator.numbered(generator.with_repeats(monthly_rows))
        ],
        "staged_lines": generator.numbered(
            [{"raw_line": generator.envelope()} for _ in range(200)]
        ),
        "mixed_lines": generator.numbered(
            [{"raw_line": generator.document()} for _ in range(200)]
        ),
        "stored_properties": generator.numbered(
            generator.with_repeats([sale(property_id="B1-0001"), *properties]), "doc_id"
        ),
        "stored_transactions": generator.numbered(
            generator.with_repeats(transactions), "doc_id"
        ),
        "id_counters": [
            {"outcode": outcode, "last_number": number}
            for outcode, number in {
                "B1": 9998,
                "B2": -4,
                "": 3,
                "ZZ9": 12,
                "Z": 10**12,
            }.items()
        ],
        "reviewed_pairs": [
            {
                "review_id": review_id,
                "left_seq": generator.pick(seqs, [seqs[0]], 1 / 3),
                "right_seq": generator.pick(seqs, [-9999]),
                "reviewed_on": date(2023, generator.random.randint(1, 6), 1),
                "same_property": generator.pick([True, False], [None]),
            }
            for review_id in range(120)
        ],
    }
