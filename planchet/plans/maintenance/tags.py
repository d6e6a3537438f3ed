"""Normalize comma-separated tags into a tag table and a junction table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    expr,
    forall,
    length,
    lit,
    posexplode,
    schema_of_variant,
    split,
    startswith,
    substr,
    transform,
    trim,
    when,
)

from planchet.functions.json import array_at, parse_variant
from planchet.functions.sharing import bind_once
from planchet.functions.text import join_tags, collate_ci_ai
from planchet.operators.ordering import with_row_number
from planchet.operators.skew import lookup
from planchet.sources.scratch import materialize, temporary_scratch
from planchet.sources.warehouse import Replace, Warehouse


def normalize_coin_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``tags`` and ``coin_tags`` tables, and return each coin's distinct tags in order with usage counts.

    Tags are deduplicated ignoring case and accents, keeping the most frequent spelling. A tag containing a comma is
    ambiguous in the comma-separated string, so it is recovered from the raw JSON if that still matches the string.
    """
    catalog = Warehouse.output(spark, out_dir, data_dir)
    with temporary_scratch(spark):
        cleaned_tags = array_distinct(
            array_remove(transform(_pieces(), lambda tag: trim(tag)), "")
        )
        occurrences = materialize(
            catalog["coins"].select(
                "api_id", posexplode(cleaned_tags).alias("place", "spelling")
            )
        )

        # Collated comparisons are slow, so pre-aggregate to one row per exact spelling.
        spellings = occurrences.groupBy("spelling").count()
        canonical_tag = expr("min(struct(-count, spelling)).spelling AS tag")
        tags = with_row_number(
            spellings.groupBy(collate_ci_ai("spelling"))
            .agg(canonical_tag)
            .select("tag"),
            ["tag"],
            "tag_id",
        )
        tag_ids = spellings.join(
            tags, collate_ci_ai("spelling") == collate_ci_ai("tag")
        ).select("spelling", "tag_id")

        ordered_tag_ids = expr(
            "array_distinct(sort_array(collect_list(struct(place, tag_id))).tag_id)"
        )
        exploded_tags = (
            lookup(occurrences, tag_ids, "spelling", "inner")
            .groupBy("api_id")
            .agg(posexplode(ordered_tag_ids))
        )
        coin_tags = exploded_tags.selectExpr(
            "api_id", "pos + 1 AS tag_no", "col AS tag_id"
        )
        catalog.commit(
            {
                "tags": Replace(tags.select("tag_id", "tag")),
                "coin_tags": Replace(coin_tags),
            }
        )

    tag_counts = (
        catalog["coin_tags"].groupBy("tag_id").agg(count("*").alias("coin_count"))
    )
    enriched_tags = lookup(
        catalog["coin_tags"],
        tag_counts.join(catalog["tags"], "tag_id"),
        "tag_id",
        "inner",
    )
    return enriched_tags.select("api_id", "tag_no", "tag_id", "tag", "coin_count")


def _pieces() -> Column:
    """Split a coin's tags on commas, keeping the raw JSON tags intact if they are a prefix of the stored string."""

    def recover_tags(json_tags: Column) -> Column:
        string_tags = json_tags.cast("array<string>")
        prefix = concat(join_tags(string_tags), lit(","))
        prefix_matches = startswith(concat("tags", lit(",")), prefix)
        remaining_tags = split(substr("tags", length(prefix) + 1), ",")
        all_strings = forall(json_tags, lambda tag: schema_of_variant(tag) == "STRING")
        return when(
            all_strings, when(prefix_matches, concat(string_tags, remaining_tags))
        )

    json_tags = array_at(
        parse_variant(when(col("tags").contains(","), col("raw_json"))), "$.tags"
    )
    return coalesce(bind_once(json_tags, recover_tags), split("tags", ","))
