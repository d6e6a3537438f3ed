"""Check that exports round-trip their source data losslessly. The edge-case values are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from planchet import jobs
from planchet.plans.exports import bulk_load
from planchet.sources.warehouse import Warehouse
from tests.support import assert_same_rows, write_tables

COINS = [
    dict(
        id=1,
        api_id=11,
        title="a\\t\t\r\n\0é",
        issuer_id=1,
        tags="x,,y",
        demonetized=2,
        demonetization_year=-44,
    ),
    dict(
        id=2,
        api_id=12,
        title="\\N",
        url="",
        issuer_id=9,
        tags="",
        weight=Decimal("0.5"),
        currency_name="Mark",
    ),
    dict(
        id=3,
        api_id=13,
        value_numeric=Decimal("-12345678.000001"),
        demonetization_date=date(978, 1, 2),
    ),
]
TABLES = {
    "coins": COINS,
    "issuers": [
        dict(
            id=1,
            api_code="north",
            name="North",
            created_at=datetime(2025, 3, 9, 2, 30, 0, 250_000),
        )
    ],
    "mints": [
        dict(id=5, api_mint_id="7", name=COINS[0]["title"]),
        dict(id=4, name="\\N", created_at=datetime(2025, 1, 1)),
    ],
    "coin_mints": [dict(coin_id=1, mint_id=mint_id) for mint_id in (5, 4, 5, 99)],
}


def test_bulk_load_line_format(scattered, tmp_path, out_dir):
    lines_df = jobs.export_bulk_load_files(
        scattered, write_tables(tmp_path / "in", **TABLES), out_dir
    )
    assert_same_rows(
        lines_df.filter("table_name != 'coins'").collect(),
        [
            ("issuers", "1", "1\tnorth\tNorth\t\\N\t2025-03-09 02:30:00.250000"),
            ("mints", "4", "4\t\\N\t\\\\N\t2025-01-01 00:00:00"),
            ("mints", "5", "5\t7\t" + r"a\\t\t\r\n\0é" + "\t\\N"),
            *(
                ("coin_mints", f"1:{mint_id}", f"1\t{mint_id}")
                for mint_id in (4, 5, 99)
            ),
        ],
    )
    fields = (
        lines_df.filter("table_name = 'coins' AND row_key = '2'")
        .first()
        .line.split("\t")
    )
    assert (len(fields), fields[2], fields[11]) == (27, "", "0.5000")


def test_lossy_export_is_not_committed(spark, tmp_path, out_dir, monkeypatch):
    monkeypatch.delitem(bulk_load.ESCAPES, "\r")
    with pytest.raises(ValueError, match="do not restore"):
        jobs.export_bulk_load_files(
            spark, write_tables(tmp_path / "in", **TABLES), out_dir
        )
    assert Warehouse(spark, out_dir).committed == []


def test_tags_with_commas_are_recovered_when_raw_json_matches(spark, tmp_path):
    raw_json = json.dumps({"tags": ["Ship, sailing", "Öre"]})
    stored_tags = ["Ship, sailing,Öre, ore,,new", "Ship, sailing,Öres", "ORE,ore", None]
    coins = [
        dict(id=coin_id, api_id=coin_id, tags=tags, raw_json=raw_json)
        for coin_id, tags in enumerate(stored_tags)
    ]
    assert sorted(
        jobs.normalize_coin_tags(spark, write_tables(tmp_path, coins=coins))
        .drop("tag_id")
        .collect()
    ) == [
        (0, 1, "Ship, sailing", 1),
        (0, 2, "ore", 2),
        (0, 3, "new", 1),
        (1, 1, "Ship", 1),
        (1, 2, "sailing", 1),
        (1, 3, "Öres", 1),
        (2, 1, "ore", 2),
    ]
