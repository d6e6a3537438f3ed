"""Generate a small catalogue, crawl log and edit queue in which almost every row is an edge case.

All data is synthetic, including the deliberately malformed JSON. Values are sampled from short lists, so duplicate
keys, keys differing only in case or accents, orphaned foreign keys and nulls are far more common than in real data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache

ISSUER_CODES = [
    "orvanth",
    "ORVÁNTH",
    "orvanth ",
    "quelmira",
    "Quelmirá",
    "zeth",
    "bram",
    "",
    "Ωμεγα",
    "ωμεγα",
]
NEW_ISSUER_CODES = ["nuvo", "NUVÓ", "lateland", "x" * 100]
ISSUER_NAMES = ["Orvanth", "ORVÁNTH", " Orvanth", "Quelmira", "Zeth", "Bram Isles", ""]
MINT_KEYS = ["1319", "17", "42", "042", "ab", "AB", "é7", "E7", ""]
NEW_MINT_KEYS = ["900", "901", "xy", "XÝ"]
MINT_NAMES = [
    "Tower",
    "TOWER",
    "Tówer",
    "Tower ",
    "Old Quay",
    "old-quay",
    "de Vale",
    "Zed 10",
    "Zed 9",
    "Двор",
    "",
]
NEW_MINT_NAMES = ["Harbour Works", "HARBOUR WÖRKS", "Hill Forge", "Lone Die"]
TITLES = [
    None,
    "",
    "TEST one",
    "tést two",
    "Testament",
    " TEST",
    "Tes",
    "10 Öre",
    "10 ore",
    "2 Öre",
    "1/2 Öre",
    "🪙",
]
YEARS = [None, -32768, -51, -50, -1, 0, 1, 1850, 1850, 1850, 1899, 1900, 1901, 2024]
WEIGHTS = [None, "0", "-1", "2.5", "2.6", "2.7001", "2.9", "3.1", "2500"]
TAGS = [
    None,
    "",
    ",",
    "Ship",
    "ship, SHIP ,Wave",
    "Wáve,wave,,",
    "Commemorative",
    "a,b,c,d,e,f,g",
]
FACE_VALUES = [
    None,
    0,
    0.1,
    1e-05,
    5e-07,
    -99999999.999999,
    99999999.9999994,
    4e28,
    " 2.5 ",
    "",
    "NaN",
    "Infinity",
    "3/8",
]
DATES = [
    None,
    "",
    "1978-01-01",
    "\t0978-01-01T00:00",
    "1747-00-00",
    "2001-02-30",
    "0000-01-01",
    "mid-1800s",
    "unknown",
]
FLAGS = [None, True, False, 0, 1, "", "0", "false"]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    '{"id": 5, "title": "cut',
    '{"id": 5} trailing',
    "{'id': 5}",
    '[{"id": 5}]',
]

# Shortly before daylight saving time starts in the time zone of the `scattered` session fixture.
START_TIME = datetime(2025, 3, 9, 1, 30)


@cache
def awkward_tables(seed=7):
    rng = random.Random(seed)
    return {
        **_generate_catalog(rng),
        **_generate_entries(rng),
        "type_files": _generate_type_files(rng),
        "api_calls": _generate_api_calls(rng),
    }


def _to_decimal(text):
    return None if text is None else Decimal(text)


def _generate_document(rng, api_id):
    choice = rng.choice
    mint_keys = [None, None, None, 42, 17, *MINT_KEYS, *NEW_MINT_KEYS]
    fields = {
        "title": choice(TITLES),
        "category": choice([None, "token", "circulation"]),
        "min_year": choice(YEARS),
        "max_year": choice(YEARS),
        "weight": choice([None, 2, 2.5, 2.50005, -2.50005, 999999.99994]),
        "size": choice([None, 20, 20.005]),
        "issuer": {
            "code": choice([None, *ISSUER_CODES, *NEW_ISSUER_CODES]),
            "name": choice([None, *ISSUER_NAMES]),
            "wikidata_id": choice([None, "Q1", "Q2"]),
        },
        "value": choice(
            [
                None,
                {
                    "text": "1 Öre",
                    "numeric_value": choice(FACE_VALUES),
                    "currency": {"name": "Öre"},
                },
            ]
        ),
        "demonetization": {
            "is_demonetized": choice(FLAGS),
            "demonetization_date": choice(DATES),
        },
        "tags": choice([None, [], ["Ship"], ["Ship", "", "Ship"]]),
        "mints": choice(
            [
                None,
                *(
                    [
                        {
                            "id": choice(mint_keys),
                            "name": choice(MINT_NAMES + NEW_MINT_NAMES),
                        }
                        for _ in range(n)
                    ]
                    for n in range(4)
                ),
            ]
        ),
        "references": [
            choice(
                [
                    7,
                    None,
                    {
                        "handbook": choice(["KM", "km", "", 3]),
                        "number": choice(["1", "2", 3]),
                    },
                ]
            )
            for _ in range(3)
        ],
        "extra": choice(
            [
                1,
                "one",
                [[1, None], {"deep": {"deeper": {"deepest": [True]}}}],
                {"a.b": 1, "a": {"b": 2}},
            ]
        ),
    }
    return {
        "id": api_id,
        **{key: value for key, value in fields.items() if rng.random() < 0.8},
    }


def _generate_type_files(rng):
    invalid_overrides = [
        {"id": None},
        {"id": -1},
        {"id": 4294967296},
        {"id": 10**30},
        {"tags": ["Ship", None]},
        {"mints": [{"id": 3}]},
        {"title": "x" * 513},
        {"weight": 999999.99995},
        {"min_year": 32768},
        {"issuer": {"code": "x" * 101, "name": "Long"}},
        {"mints": [{"name": "x" * 256}]},
    ]
    boundary_overrides = [
        {"id": 0},
        {"id": 4294967295},
        {"title": "🪙" * 512},
        {"issuer": {"code": "x" * 101}},
        {"mints": [{}]},
    ]
    documents = [
        _generate_document(rng, 100 if rng.random() < 1 / 3 else rng.randrange(90, 200))
        for _ in range(420)
    ]
    documents += [
        _generate_document(rng, 300 + i) | override
        for i, override in enumerate(invalid_overrides + boundary_overrides)
    ]
    files = {}
    for i, document in enumerate(documents):
        content = json.dumps(
            document, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )
        files[f"drop_{i}/type_{document['id']}.json"] = content
        if rng.random() < 0.1:
            files[f"drop_{i}/type_{document['id']}.old.json"] = content
    files |= {
        f"drop_1/type_{400 + i}.json": content
        for i, content in enumerate(MALFORMED_JSON)
    }
    for name in (
        "type_0012.json",
        "type_13 (1).json",
        "type_.json",
        "TYPE_14.JSON",
        "type_15.json.tmp",
        "a/type_16.json",
    ):
        files[f"drop_2/{name}"] = '{"id": 77}'
    return [{"path": path, "content": content} for path, content in files.items()]


def _generate_catalog(rng):
    choice = rng.choice
    coins = [
        {
            "id": 2 * i,
            "api_id": api_id,
            "title": choice([*TITLES, "x" * 513]),
            "category": choice([None, "token"]),
            "issuer_id": choice([None, 1, 1, 1, 1, 2, 3, 4, 5, 99]),
            "min_year": choice(YEARS),
            "max_year": choice([*YEARS, 32767]),
            "value_numeric": _to_decimal(choice([None, "0", "0.25"])),
            "weight": _to_decimal(choice(WEIGHTS)),
            "size": _to_decimal(choice([None, None, "0", "20", "20", "20", "21.5"])),
            "thickness": _to_decimal(choice([None, "0", "1.1", "1.2", "1.3"])),
            "composition": choice(
                [None, "Silver", " SILVER ", "silver", "Zinc", "(?)"]
            ),
            "demonetized": choice([None, 0, 0, 1, 2]),
            "demonetization_date": choice([None, date(1978, 1, 1)]),
            "demonetization_year": choice([None, None, 1978]),
            "obverse_picture": choice([None, "", "front.jpg"]),
            "tags": choice(TAGS),
            "raw_json": choice(
                [json.dumps(_generate_document(rng, api_id))] * 5
                + [choice(MALFORMED_JSON), '{"source": "card"}', '{"source": 1}']
            ),
            "created_at": choice(
                [None, datetime(2023, 12, 31, 23, 59, 59), datetime(2024, 1, 1)]
            ),
        }
        for i, api_id in enumerate([*rng.sample(range(1, 160), 140), -5, 2**32], 1)
    ]
    coin_mint_pairs = {
        (rng.randrange(2, 300, 2), choice([1, 1, 1, 77, *range(1, 19)]))
        for _ in range(400)
    }
    action_times = [
        None,
        *(
            START_TIME + timedelta(minutes=minutes)
            for minutes in (0, 0, 29, 59, 89, 119.01, 400, 430, 461)
        ),
    ]
    return {
        "issuers": [
            {
                "id": i,
                "api_code": code,
                "name": ISSUER_NAMES[i % 7 - 1],
                "wikidata_id": "Q0",
                "created_at": START_TIME,
            }
            for i, code in enumerate(ISSUER_CODES, 1)
        ],
        "mints": [
            {
                "id": i,
                "api_mint_id": key,
                "name": choice(MINT_NAMES) if i < 24 else f"Lonely {i // 2}",
            }
            for i, key in enumerate(MINT_KEYS + [None] * 19, 1)
        ],
        "coins": coins,
        "coin_mints": [
            {"coin_id": coin_id, "mint_id": mint_id}
            for coin_id, mint_id in sorted(coin_mint_pairs)
        ],
        "related_types": [
            {
                "id": i,
                "coin_id": rng.randrange(2, 310, 2),
                "related_api_id": choice([7, -1, *rng.sample(range(180), 6)]),
            }
            for i in range(1, 150)
        ],
        "coin_audit": [
            {
                "id": i,
                "coin_api_id": choice([None, *rng.sample(range(200), 9)]),
                "action": choice(["INSERT"] * 5 + ["insert", None, "x" * 21]),
                "action_time": choice(action_times),
            }
            for i in range(1, 200)
        ],
    }


def _generate_entries(rng):
    choice = rng.choice
    issuer_codes = [None, *ISSUER_CODES, *NEW_ISSUER_CODES]
    mint_keys = [None, None, *MINT_KEYS, *NEW_MINT_KEYS]
    api_ids = [None, 3, 4, *range(150, 175)]
    edits = [
        {
            "edit_id": i,
            "op": choice(["retitle", "add_variant", "add_variant", "RETITLE", None]),
            "api_id": (api_id := choice(api_ids)),
            "title": choice(TITLES),
            "new_api_id": choice([api_id, choice(api_ids), choice(api_ids), 1000 + i]),
            "note": choice([None, "overstrike"]),
        }
        for i in range(150)
    ]
    return {
        "issuer_entries": [
            {
                "entry_id": i,
                "api_code": choice(issuer_codes),
                "name": choice([None, *ISSUER_NAMES]),
                "wikidata_id": f"Q{i}",
            }
            for i in range(30)
        ],
        "mint_entries": [
            {
                "entry_id": i,
                "api_mint_id": choice(mint_keys),
                "name": choice([None, *MINT_NAMES]),
            }
            for i in range(30)
        ],
        "coin_entries": [
            {
                "entry_id": i,
                "api_id": choice(api_ids),
                "title": choice(TITLES),
                "category": f"category {i}",
                "issuer_code": choice([*issuer_codes, "unknown"]),
                "min_year": choice(YEARS),
                "weight": _to_decimal(choice(WEIGHTS)),
                "source": choice([None, 'the "blue" cards']),
                "api_mint_ids": choice(
                    [None, [], rng.choices([*mint_keys, "unknown"], k=4)]
                ),
            }
            for i in range(80)
        ],
        "coin_edits": edits + rng.sample(edits, 30),
    }


def _generate_api_calls(rng):
    choice = rng.choice
    calls = []

    def add_call(run_id, kind, body, status=200, **columns):
        called_at = choice(
            [
                None,
                *(
                    START_TIME + timedelta(seconds=rng.uniform(0, hours * 3600))
                    for hours in (2, 2, 2, 60)
                ),
            ]
        )
        body = body if isinstance(body, str | None) else json.dumps(body)
        row = {
            "run_id": run_id,
            "call_seq": 3 * len(calls),
            "called_at": called_at,
            "kind": kind,
            "status": status,
        }
        calls.append(
            {
                **row,
                "body": body,
                "strategy": choice([None, "year", "q", "Q"]),
                **columns,
            }
        )

    def make_listing(ids):
        return {"types": [{"id": api_id} for api_id in ids]}

    def make_edge_case_listing():
        id_values = [
            None,
            False,
            True,
            0,
            "",
            "0",
            "+12",
            "-3",
            " 4",
            "13.5",
            12.9,
            0.4,
            2**63,
            [],
            {},
            [1],
            "n/a",
        ]
        id_values += [rng.randrange(80, 260) for _ in range(17)]
        items = [
            choice(
                [
                    7,
                    None,
                    *[
                        {
                            key: choice(id_values)
                            for key in rng.sample(["id", "type_id", "typeId"], 2)
                        }
                    ]
                    * 6,
                ]
            )
            for _ in range(5)
        ]
        count = choice([None, 0, -1, 1, 100, 101, "250", "many", 2.5, True])
        return choice(
            [
                items,
                {"count": count, "types": 3, "data": items},
                {"types": [], "data": items},
                {"count": count, "items": items},
            ]
        )

    for run_id in (1, 1, 1, 2, 3):
        for _ in range(40):
            body = choice(
                [make_edge_case_listing()] * 4 + [choice([*MALFORMED_JSON, "{ }"])]
            )
            add_call(
                run_id,
                choice(["probe", "page", "fallback"]),
                body,
                choice([200] * 6 + [None, 404, 429, 503]),
                page=choice([None, 0, 1, 2, 20, 21]),
            )
        for _ in range(25):
            value = choice(
                [
                    None,
                    "latest",
                    "0012",
                    "1" * 19,
                    *(str(rng.randrange(200, 260)) for _ in range(6)),
                ]
            )
            body = choice(
                [
                    _generate_document(rng, 1),
                    {"title": 5},
                    [1],
                    {},
                    choice(MALFORMED_JSON),
                ]
            )
            add_call(run_id, "detail", body, choice([200, 200, 200, 500]), value=value)
        issuers = [
            choice([{"code": choice([*ISSUER_CODES, None, 5])}, "bare"])
            for _ in range(8)
        ]
        add_call(
            run_id,
            "issuers",
            choice([issuers, {"issuers": issuers}, {"issuers": {"code": "zeth"}}]),
        )

    # Run 4 stalls twice, first with a small id pool that fallback pages then grow to exactly 1,000 ids and beyond.
    for ids in (
        [range(1, 101)]
        + [[1]] * 40
        + [[101]]
        + [[]] * 42
        + [range(500, 700)]
        + [[1]] * 41
    ):
        add_call(4, "page", make_listing(ids))
    for page, ids in [
        (3, range(2000, 2005)),
        (1, range(50, 1001)),
        (2, [1]),
        (4, [3000]),
    ]:
        add_call(4, "fallback", make_listing(ids), page=page)
    # Run 5 has no sampled pages, more issuers than the sample size, and more ids than the per-run fetch limit.
    for page in (2, 1, 1):
        add_call(
            5, "fallback", make_listing(rng.sample(range(5000, 9000), 900)), page=page
        )
    add_call(5, "issuers", [{"code": f"code{i % 250}"} for i in range(300)])
    # Run 6 has nearly exhausted its API call budget, and run 7 has exceeded it.
    for run_id, num_calls in ((6, 1990), (7, 2005)):
        add_call(run_id, "page", make_listing(range(600, 630)))
        for _ in range(num_calls):
            add_call(run_id, "probe", None, 429)
    return calls + rng.sample(calls[:500], 80)
