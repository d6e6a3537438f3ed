"""Export the catalogue as tab-separated text for bulk loading into relational databases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    nullif,
    replace,
    rpad,
    split,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from planchet.operators.rows import union_all
from planchet.schemas import CATALOG_TABLES, Field, Table
from planchet.sources.warehouse import Replace, Warehouse

NULL_MARKER = r"\N"

# Characters that must be escaped inside a field. Backslashes are escaped separately, by doubling.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}


def export_bulk_load_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each table as text with one line per row, verify the round trip, and return the lines read back.

    The files are parsed and compared with the source tables by checksum. On a mismatch, the job fails and the previous
    export remains current. Rows are exported as is, even if they violate a constraint, except that ``coin_mints`` links
    are deduplicated.
    """
    catalog = Warehouse(spark, data_dir)
    export = Warehouse.side_output(spark, out_dir, data_dir)
    tables = {name: catalog[name] for name in CATALOG_TABLES} | {
        "coin_mints": catalog["coin_mints"].distinct()
    }

    def verify_round_trip(name: str, lines: DataFrame) -> None:
        if _table_checksum(parse_lines(lines, CATALOG_TABLES[name])) != _table_checksum(
            tables[name]
        ):
            raise ValueError(f"The text files of {name} do not restore its rows")

    changes = {
        name: Replace(serialize_lines(tables[name], table), "text")
        for name, table in CATALOG_TABLES.items()
    }
    export.commit(changes, verify=verify_round_trip)
    return union_all(
        export[name].select(
            lit(name).alias("table_name"),
            translate(substring_index("line", "\t", len(table.key)), "\t", ":").alias(
                "row_key"
            ),
            "line",
        )
        for name, table in CATALOG_TABLES.items()
    )


def serialize_lines(df: DataFrame, table: Table) -> DataFrame:
    """Serialize each row into a ``line`` column of tab-separated fields in schema order."""
    fields = (
        coalesce(_serialize_field(field), lit(NULL_MARKER)) for field in table.fields
    )
    return df.select(concat_ws("\t", *fields).alias("line"))


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the output of :func:`serialize_lines` back into typed rows."""
    split_lines = lines.select(split("line", "\t").alias("fields"))
    return split_lines.select(
        *(
            _deserialize_field(get("fields", index), field)
            for index, field in enumerate(table.fields)
        )
    )


def _serialize_field(field: Field) -> Column:
    text = col(field.name).cast("string")
    if field.type == "string":
        return _replace_all(text, {"\\": "\\\\"} | ESCAPES)
    if field.type == "timestamp_ntz":
        fraction = rpad(get(split(text, r"\."), 1), 6, "0")
        return nullif(concat_ws(".", substring_index(text, ".", 1), fraction), lit(""))
    return text


def _deserialize_field(text: Column, field: Field) -> Column:
    value = text
    if field.type == "string":
        # Split on escaped backslashes first so that they are not misread as the start of an escape sequence.
        unescape_map = {escape: character for character, escape in ESCAPES.items()}
        value = array_join(
            transform(
                split(text, r"\\\\"), lambda part: _replace_all(part, unescape_map)
            ),
            "\\",
        )
    return when(text != NULL_MARKER, value.try_cast(field.type)).alias(field.name)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, old: replace(acc, lit(old), lit(replacements[old])),
        replacements,
        text,
    )


def _table_checksum(df: DataFrame) -> tuple:
    """Return the row count and the sum of row hashes, so two tables can be compared without shuffling either."""
    row_hash = xxhash64(*df.columns, *(isnull(column) for column in df.columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first())
