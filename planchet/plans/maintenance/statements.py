"""Preview the effect of individual maintenance statements."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from planchet.operators.rows import row_key, union_all
from planchet.plans.maintenance.deletes import delete_mint, empty_related_types
from planchet.plans.maintenance.updates import flag_old_coins, tag_issuer_coins
from planchet.schemas import COINS
from planchet.session import run_concurrently

DELETE_STATEMENTS = {"delete_mint": delete_mint, "empty_related": empty_related_types}
UPDATE_STATEMENTS = {"flag_old": flag_old_coins, "tag_issuer": tag_issuer_coins}


def run_maintenance_statement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each of the four statements independently against the catalogue and return the deleted or updated rows.

    The statements are isolated from each other: each writes its own catalogue to a subdirectory of ``out_dir`` named
    after the statement. This lets a curator preview a statement before running it in place.
    """

    def run_statement(name: str) -> DataFrame:
        affected_rows = (DELETE_STATEMENTS | UPDATE_STATEMENTS)[name](
            spark, data_dir, out_dir and f"{out_dir}/{name}"
        )
        if name in UPDATE_STATEMENTS:
            affected_rows = affected_rows.select(
                lit("coins").alias("table_name"), row_key(COINS), "demonetized", "tags"
            )
        return affected_rows.select(lit(name).alias("statement"), "*")

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(run_statement, name)
                for name in DELETE_STATEMENTS | UPDATE_STATEMENTS
            ),
        )
    )
