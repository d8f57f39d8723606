"""Small test tables with frequent edge cases. All records, pages, URLs and malformed files are synthetic."""

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from floodrate.functions.rates import RATES
from tests.plain_landing import ALGORITHMS

_BOUNDARY_DAYS = [
    date(2021, 3, 31),
    date(2021, 4, 1),
    date(2022, 2, 28),
    date(2022, 3, 1),
    date(2022, 3, 31),
    date(2022, 4, 1),
    date(2024, 2, 28),
    date(2024, 2, 29),
    date(2025, 2, 28),
    date(2026, 2, 28),
    date(2026, 3, 1),
    None,
]
_LINE_BREAKS = ["two\nlines", "cr\r\nlf", "cr\r"]
_CITIES = [
    "",
    " ",
    None,
    "null",
    "N/A",
    'a "b", c',
    "back\\slash\\",
    *_LINE_BREAKS,
    '""',
    "#1",
    "水辺",
]
_EDGE_CASE_ZONES = [None, "", " ", "A00", "A30", "A31", "V30", "AHB", "AOB", "a01"]

PAGES = {
    "empty.html": "",
    "prose.html": "<p>No table, only 1 < 2.</p>",
    "decoys.html": "<!-- <table><tr><td>x</td></tr></table> --><script>'<table><tr><td>y'</script>",
    "first_visible.html": """<table style="display : none"><tr><td>hidden</table><table><tr><td> &nbsp;</table>
        <TABLE summary="a > b"><CAPTION>Title</CAPTION><TR><TH>Zone<TH>Rate<TR><TD>AE<TD>1.5</TABLE>
        <table><tr><td>second</table>""",
    "hidden_parts.html": """<table><tr><th>a<th style='display:none'>gone<th>b<tr style="display:none"><td>no<td>no
        <tr><td>x<span style="display: none">y<span>z</span>y</span>!<style>td{}</style>
        <td><img style="display:none">kept<br style="display:none">on</table>""",
    "spacing.html": """<table><tr><td> a<br>b <td>c\n  d<td>e \n f<td>&nbsp;g&nbsp;&nbsp;h\ti
        <td>x &amp;amp; &#178;</table>""",
    "spans.html": """<table><thead><tr><th rowspan=3>Id<th colspan="2">Rate<th></th><tr><th>Basic<th></thead>
        <tfoot><tr><td>All<td>9</tfoot><tbody><tr><td rowspan=2 colspan=2>wide<td>1<tr><td>2<td rowspan=2>tall
        <tr><td>short</tbody></table>""",
    "nested.html": """<table><tr><th>a<th>b
        <tr><td>in <table><tr><td>north </td><th>south</th></tr></table> out<td>2</table>""",
    "repeats.html": "<table><tr><th>a<th>a<th>a.1<th>A<th><th>a<th>source<th>Unnamed: 4<tr><td>1<td>2</table>",
    "header_only.html": "<table><thead><tr><th>Name<th>Type</thead></table>",
    "types.html": """<table><tr><th>int<th>gap<th>huge<th>real<th>truth<th>mixed<th>none<th>labelled
        <tr><td>1,200<td>1<td>9223372036854775808<td>.5<td>TRUE<td>1,000<td>N/A<td>Type 5
        <tr><td>+007<td>#N/A N/A<td>1<td>-2E-3<td>nan<td>a,b<td><td>Name Name x
        <tr><td>-9223372036854775808<td>3<td>2<td>1,234.5<td>false<td>tRue<td>-1.#IND<td>Name
        <tr><td>0<td>4<td>3<td>7<td>False<td>١٢<td>None<td>Is&nbsp;Searchable yes</table>""",
    "_under.html": "<table><tr><td>1</table>",
    ".dot.html": "<table><tr><td>1</table>",
    "a.v2.html": "<table><tr><td>1</table>",
    "a.html": '<table><tr><td>say "hi", twice<tr><td></table>',
    "sub/page.html": "<table><tr><td>1</table>",
    "upper.HTML": "<table><tr><td>1</table>",
    "fields.v2.html": """<table><tr><th>Type<th>Name<th>Description<tr><td>Type text<td>Name zone<td>Description N/A
        <tr><td>date<td>zone<td>repeat<tr><td>text<td>NA<td>unnamed<tr><td>text<td>gone<td>Description
        <tr><td><td>same<td></table>""",
    "fields.v3.html": "<table><tr><th>Name<th>Type<tr><td><td>text</table>",
    "fields.v10.html": """<table><tr><th>Name<th>Type<th>Title
        <tr><td>zone<td>text<tr><td>1,000<td>bigint<tr><td>same</table>""",
    "fields.v011.html": "<table><tr><th>Name<th>Type<tr><td>padded<td>text</table>",
}

MALFORMED_MANIFESTS = [
    "",
    " ",
    "[",
    "[] []",
    "[],[]",
    '[{"name": "a", "url": "u"}] x',
    '[{"name": "a", "url": "u"}]]',
    "[{'name': 'a', 'url': 'u'}]",
    "null",
    '"[]"',
    '{"name": "a", "url": "u"}',
    '[{"name": "a", "url": "u"}, null]',
    '["{\\"name\\": \\"a\\", \\"url\\": \\"u\\"}"]',
    '[[{"name": "a", "url": "u"}]]',
    '[{"Name": "a", "url": "u"}]',
    '[{"name": null}, 7]',
    '[{"name": "a", "notes": {"url": "u"}}]',
    '[{"name": "../a", "url": "u", "filename": "a..b"}, {"name": "a/\\u002e.", "url": "u"}]',
    '[{"name": "a", "url": "u", "filename": "/a"}]',
]

DICTIONARY = {
    "id": "bigint",
    "policyEffectiveDate": "date",
    "censusTract": "text",
    "occupancyType": "integer",
    "primaryResidenceIndicator": "boolean",
    "rateMethod": "text",
    "subsidizedRateType": "text",
    "ratedFloodZone": "text",
    "policyCost": "bigint",
    "neverSent": "text",
} | dict.fromkeys(RATES, "decimal")

# Maps each field to (typical values, edge-case values).
_FIELD_VALUES = {
    "id": (
        list("123456789"),
        ["", "x1", "9223372036854775807", "9223372036854775808", "+1"],
    ),
    "policyEffectiveDate": (
        ["2021-06-01"],
        ["2021-02-29", "2021-6-1", "2024-02-29", "2021-06-01 ", ""],
    ),
    "censusTract": (["01001", "01002"], ['"a,b"', '"say ""x"""', '""', " ", "é"]),
    "occupancyType": (
        ["1", "11"],
        ["2147483648", "-2147483648", "1.0", " 1", '"1"', "001", "١"],
    ),
    "primaryResidenceIndicator": (["true", "false"], ["True", "1", ""]),
    "rateMethod": (["1"], ["", "RatingEngine"]),
    "subsidizedRateType": (["N", "P"], [""]),
    "ratedFloodZone": (["A01", "X"], ["null"]),
    "basicBuildingRate": (
        ["0.5", "2"],
        ["-0.25", "1e3", "NaN", '"1,5"', "1.2.3", "-", ""],
    ),
    "propertyState": (["FL"], [""]),
    "PolicyCost": (["5"], ["x"]),
}


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    policies = _generate_policies(rng)
    return {
        "policies": policies,
        "policy_updates": _generate_updates(rng, policies),
        "policy_dictionary": [
            {"field_name": name, "field_type": dtype}
            for name, dtype in DICTIONARY.items()
        ],
        "html_pages": [
            {"source": source, "html": html} for source, html in PAGES.items()
        ],
        **_generate_landing_tables(rng),
    }


def _generate_policy(rng: random.Random) -> dict:
    def sample(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical_values)

    start = sample(
        [date(year, 6, 1) for year in (2021, 2021, 2021, 2022, 2023, 2024, 2025)],
        _BOUNDARY_DAYS,
    )
    offset_dates = [start and start + timedelta(days) for days in (-1, 0, 30, 31, 9000)]
    rates = [
        sample([0, 250, 250, 500, 750], [None, -125, 1, 2250, 9000, 99000])
        for _ in RATES
    ]
    return {
        "policyEffectiveDate": start,
        "policyTerminationDate": sample(
            [start and date(start.year + 1, 6, 1)], [None, *offset_dates]
        ),
        "cancellationDate": sample([None], offset_dates),
        "originalNBDate": sample(
            [date(2001, 2, 3)] * 60
            + [date(2010, 1, 1) + timedelta(days) for days in range(120)],
            [
                None,
                date(2020, 12, 31),
                date(2021, 3, 31),
                date(2021, 4, 1),
                date(2023, 2, 1),
            ],
        ),
        "propertyState": sample(
            ["FL", "FL", "FL", "TX"], [None, "", "fl", "FL ", "01", "a/b=c%"]
        ),
        "censusTract": sample(
            ["12001000100"] * 4 + ["01003000200"],
            [None, "", " ", "1003000200", "12001000100\n"],
        ),
        "reportedZipCode": sample(["00501", "33001"], [None, ""]),
        "reportedCity": rng.choice(_CITIES),
        "latitude": sample(
            [Decimal(tenths) / 10 for tenths in range(-3, 4)], [None, Decimal("999.9")]
        ),
        "longitude": sample(
            [Decimal(tenths) / 10 for tenths in range(-5, 5)], [None, Decimal("-999.9")]
        ),
        "occupancyType": sample([1, 11], [None, 2]),
        "primaryResidenceIndicator": rng.choice([True, False, None]),
        "originalConstructionDate": sample(
            [date(year, 1, 1) for year in range(1950, 2000)], [None]
        ),
        "elevationDifference": sample([-2, 0, 3], [None, 9999, -2_000_000_000]),
        "rateMethod": sample(["1", "1", "RatingEngine"], [None, "", "ratingengine"]),
        "subsidizedRateType": sample(["N", "P"], [None, "", "n"]),
        "ratedFloodZone": sample(["AE", "AE", "X", "A01"], _EDGE_CASE_ZONES),
        **{
            name: None if rate is None else Decimal(rate) / 1000
            for name, rate in zip(RATES, sample([rates], [[0] * 4]))
        },
        "totalBuildingInsuranceCoverage": sample(
            list(range(10_000, 160_000, 10_000)), [None, 0, -5]
        ),
        "totalContentsInsuranceCoverage": sample([0, 20_000], [None, 5]),
        "policyCost": sample(
            [rng.randrange(1, 3000), rng.choice([100, 140, 141, 300, 500, 700, 1500])],
            [None, 0, 0, -1, -100, -300, -rng.randrange(1000), 65_535, 65_536, 200_000],
        ),
    }


def _generate_policies(rng: random.Random) -> list[dict]:
    records = [_generate_policy(rng) for _ in range(3000)]
    return [
        record | {"id": row_id}
        for row_id, record in enumerate(records + rng.choices(records, k=100), start=-5)
    ]


def _generate_updates(rng: random.Random, policies: list[dict]) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(1000), 500):
        released_at = datetime(2026, 4, rng.choice([1, 8, 15]), rng.choice([0, 23]))
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(days=40),
            ]
        )
        target = rng.choice([policies[0], *rng.choices(policies[:150], k=2)])
        withdrawn = rng.random() < 0.2
        record = (
            {}
            if withdrawn
            else rng.choice(
                [target, target | {"policyCost": None}, _generate_policy(rng)]
            )
        )
        record_id = rng.choice([target["id"]] * 8 + [None, 90_000 + rng.randrange(10)])
        metadata = {
            "update_id": update_id,
            "released_at": released_at,
            "received_at": released_at + delay,
        }
        updates.append(record | metadata | {"withdrawn": withdrawn, "id": record_id})
    return updates + rng.choices(updates, k=60)


def _generate_csv_extract(rng: random.Random) -> bytes:
    header = rng.choice(
        [list(_FIELD_VALUES)] * 3
        + [rng.sample(list(_FIELD_VALUES), 9), [*_FIELD_VALUES, "id"]]
    )
    lines = rng.choice([[], [""], ["", ""]]) + [
        ",".join(rng.choice([name] * 20 + [f'"{name}"']) for name in header)
    ]
    for _ in range(rng.randrange(25)):
        values = [
            rng.choice(_FIELD_VALUES[name][rng.random() < 0.08]) for name in header
        ]
        lines.append(
            ",".join(rng.choice([values] * 12 + [values[:-1], [*values, ""], []]))
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    ).encode()


def _generate_landing_tables(rng: random.Random) -> dict[str, list[dict]]:
    names = [
        f"{prefix}{i}.csv"
        for i in range(10)
        for prefix in ("f", "_f", ".f", "sub/añ o")
    ]
    content_by_url = {
        f"https://files.example/{name}": _generate_csv_extract(rng) for name in names
    }
    downloads = list(zip(names, content_by_url.values()))[5:]
    landed = {
        name: rng.choice([content] * 5 + [b"", _generate_csv_extract(rng)])
        for name, content in downloads
    }
    landed |= {
        "copy.CSV": landed[names[9]],
        "F9.csv": b"",
        "raw.bin": b"\xff\x00",
        "bad.csv": b",x\xff,id\n1,2,3\n",
        "7": b"7",
    }

    def generate_entry(pool: list[str]) -> dict:
        name = rng.choice(pool)
        algorithm = rng.choice(ALGORITHMS)
        url = f"https://files.example/{rng.choice([name] * 3 + [rng.choice(pool)])}"
        digest = hashlib.new(algorithm, content_by_url[url]).hexdigest()
        return {
            **rng.choice(
                [
                    {"name": name},
                    {"name": 7, "filename": name},
                    {"name": name, "filename": None},
                ]
            ),
            "url": rng.choice([url] * 25 + ["dead", "error", "no body"]),
            "checksum": rng.choice(
                [digest] * 12 + [digest.upper()] * 3 + [None, "", "", "0"]
            ),
            "checksum_algorithm": rng.choice(
                [algorithm] * 10 + [algorithm.upper(), "", "crc32"]
            ),
        }

    manifests = [
        [generate_entry(pool) for _ in range(rng.randrange(9))]
        for pool in (rng.sample(names, 3) for _ in range(60))
    ]
    bodies = [
        json.dumps(manifest, indent=rng.choice([None, 1])) for manifest in manifests
    ]
    bodies += ['[{"name": 7, "url": ""}]', *MALFORMED_MANIFESTS]
    responses = [
        {"url": url, "http_status": 200, "content": content}
        for url, content in content_by_url.items()
    ]
    responses += [
        {"url": "error", "http_status": 503, "content": b"busy"},
        {"url": "no body", "http_status": 200},
    ]
    return {
        "manifests": [
            {"manifest_id": manifest_id, "body": body}
            for manifest_id, body in enumerate(bodies)
        ],
        "remote_files": responses,
        "landed_files": [
            {
                "filename": name,
                "content": content,
                "modified_at": datetime(2026, 5, rng.randrange(1, 4)),
            }
            for name, content in landed.items()
        ],
    }
