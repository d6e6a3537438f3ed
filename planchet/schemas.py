"""Table schemas: columns, types, maximum lengths, primary keys and foreign keys.

These definitions are the single source of truth for reading and writing tables, validating documents, applying
defaults, cascading deletes and checking constraints.
"""

from __future__ import annotations

from dataclasses import dataclass

MAX_API_ID = 4_294_967_295

CASCADE = "cascade"
SET_NULL = "set null"

# Sentinel for columns that default to the row's insert timestamp.
INSERT_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``width`` is the maximum length in Unicode code points. ``parent`` is the table whose ``id`` a foreign key references.
    """

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False
    unique: bool = False
    bounds: tuple[int, int] | None = None
    default: object = None
    parent: str | None = None
    on_delete: str = CASCADE


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered columns and primary key.

    Wide tables also declare a bucket column, so that updating some rows never shuffles the rest.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)
    bucket_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]


_ID = Field("id", "bigint", required=True)
_CREATED_AT = Field("created_at", "timestamp_ntz", default=INSERT_TIME)
_ENTRY_ID = Field("entry_id", "bigint", required=True)

ISSUERS = Table(
    "issuers",
    (
        _ID,
        Field("api_code", width=100, required=True, unique=True),
        Field("name", width=200, required=True),
        Field("wikidata_id", width=64),
        _CREATED_AT,
    ),
)

MINTS = Table(
    "mints",
    (
        _ID,
        Field("api_mint_id", width=64, unique=True),
        Field("name", width=255, required=True),
        _CREATED_AT,
    ),
)

COINS = Table(
    "coins",
    (
        _ID,
        Field("api_id", "bigint", required=True, unique=True, bounds=(0, MAX_API_ID)),
        Field("url", width=512),
        Field("title", width=512),
        Field("category", width=100),
        Field("issuer_id", "bigint", parent="issuers", on_delete=SET_NULL),
        Field("min_year", "smallint"),
        Field("max_year", "smallint"),
        Field("value_text", width=255),
        Field("value_numeric", "decimal(14,6)"),
        Field("currency_name", width=200),
        Field("weight", "decimal(10,4)"),
        Field("size", "decimal(8,2)"),
        Field("thickness", "decimal(8,2)"),
        Field("shape", width=80),
        Field("composition", width=255),
        Field("technique", width=255),
        Field("orientation", width=50),
        Field("demonetized", "tinyint", default=0),
        Field("demonetization_date", "date"),
        Field("demonetization_year", "smallint"),
        Field("obverse_picture", width=512),
        Field("reverse_picture", width=512),
        Field("comments"),
        Field("tags"),
        Field("raw_json"),
        _CREATED_AT,
    ),
    bucket_column="api_id",
)

# Join key for applying changes to coins: the bucket column, plus ``id`` in case a source id is duplicated.
COIN_KEY = ("api_id", "id")

COIN_MINTS = Table(
    "coin_mints",
    (
        Field("coin_id", "bigint", required=True, parent="coins"),
        Field("mint_id", "bigint", required=True, parent="mints"),
    ),
    key=("coin_id", "mint_id"),
)

RELATED_TYPES = Table(
    "related_types",
    (
        _ID,
        Field("coin_id", "bigint", required=True, parent="coins"),
        Field("related_api_id", "bigint", required=True, bounds=(0, MAX_API_ID)),
        Field("note", width=255),
    ),
)

COIN_AUDIT = Table(
    "coin_audit",
    (
        _ID,
        Field("coin_api_id", "bigint"),
        Field("action", width=20),
        Field("action_time", "timestamp_ntz", default=INSERT_TIME),
        Field("notes"),
    ),
)

TYPE_FILES = Table(
    "type_files",
    (
        Field("path", required=True),
        Field("landed_at", "timestamp_ntz"),
        Field("content"),
    ),
    key=("path",),
)

API_CALLS = Table(
    "api_calls",
    (
        Field("run_id", "bigint", required=True),
        Field("call_seq", "bigint", required=True),
        Field("called_at", "timestamp_ntz"),
        Field("kind", required=True),
        Field("strategy"),
        Field("value"),
        Field("page", "int"),
        Field("status", "int"),
        Field("body"),
    ),
    key=("run_id", "call_seq"),
)

ISSUER_ENTRIES = Table(
    "issuer_entries",
    (_ENTRY_ID, Field("api_code"), Field("name"), Field("wikidata_id")),
    key=("entry_id",),
)

MINT_ENTRIES = Table(
    "mint_entries", (_ENTRY_ID, Field("api_mint_id"), Field("name")), key=("entry_id",)
)

COIN_ENTRIES = Table(
    "coin_entries",
    (
        _ENTRY_ID,
        Field("api_id", "bigint"),
        Field("title"),
        Field("category"),
        Field("issuer_code"),
        Field("min_year", "smallint"),
        Field("max_year", "smallint"),
        Field("value_text"),
        Field("value_numeric", "decimal(14,6)"),
        Field("weight", "decimal(10,4)"),
        Field("tags"),
        Field("source"),
        Field("api_mint_ids", "array<string>"),
        Field("url"),
        Field("currency_name"),
        Field("size", "decimal(8,2)"),
        Field("shape"),
        Field("composition"),
        Field("technique"),
        Field("orientation"),
        Field("obverse_picture"),
        Field("reverse_picture"),
        Field("comments"),
        Field("raw_json"),
    ),
    key=("entry_id",),
)

COIN_EDITS = Table(
    "coin_edits",
    (
        Field("edit_id", "bigint", required=True),
        Field("edited_at", "timestamp_ntz"),
        Field("op"),
        Field("api_id", "bigint"),
        Field("title"),
        Field("new_api_id", "bigint"),
        Field("note"),
    ),
    key=("edit_id",),
)

CATALOG_TABLES = {
    table.name: table
    for table in (ISSUERS, MINTS, COINS, COIN_MINTS, RELATED_TYPES, COIN_AUDIT)
}
INPUT_TABLES = {
    table.name: table
    for table in (
        TYPE_FILES,
        API_CALLS,
        ISSUER_ENTRIES,
        MINT_ENTRIES,
        COIN_ENTRIES,
        COIN_EDITS,
    )
}
TABLES = CATALOG_TABLES | INPUT_TABLES


def get_referencing_foreign_keys(parent: str) -> list[tuple[Table, Field]]:
    """Return the (table, field) pair for each catalog foreign key that references the ``parent`` table."""
    return [
        (table, field)
        for table in CATALOG_TABLES.values()
        for field in table.fields
        if field.parent == parent
    ]
