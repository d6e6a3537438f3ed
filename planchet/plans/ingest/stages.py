"""Jobs that run a single load stage in isolation to preview its effect.

Each job writes only its own stage's tables, using the ids that :func:`~planchet.plans.ingest.loads.load_catalog` would
assign. ``out_dir`` is for inspection only and is not a complete catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planchet.operators.documents import filter_loadable, read_documents
from planchet.operators.ids import get_id_high_water_mark, with_stored_id
from planchet.operators.loader import Loader
from planchet.operators.rows import upsert_by_key
from planchet.schemas import COIN_MINTS
from planchet.session import run_concurrently
from planchet.sources.scratch import materialize
from planchet.sources.warehouse import Replace, Warehouse


def upsert_issuers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the issuers referenced in the documents, using the latest reference to each, and return all issuers.

    References missing a code or a name are ignored. The name and Wikidata id are overwritten, even with a null, while
    the code keeps its original spelling.
    """
    catalog = Warehouse(spark, data_dir)
    output = Warehouse.side_output(spark, out_dir, data_dir)
    issuer_updates = Loader(catalog).issuers(
        filter_loadable(read_documents(spark, data_dir))
    )
    output.commit(
        {"issuers": Replace(upsert_by_key(catalog["issuers"], issuer_updates))}
    )
    issuers = with_stored_id(output["issuers"], catalog["issuers"])
    return issuers.selectExpr(
        "api_code", "id", "name", "wikidata_id", "stored_id IS NULL AS inserted"
    )


def upsert_mints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the mints referenced in the documents, without duplicating keyless mints, and return all mints.

    A reference with a key inserts or renames that mint. A reference without a key inserts a mint only if no mint has
    that name at that point in the load.
    """
    catalog = Warehouse(spark, data_dir)
    output = Warehouse.side_output(spark, out_dir, data_dir)
    documents = materialize(
        filter_loadable(read_documents(spark, data_dir)).select(
            "path", "api_id", "mints"
        )
    )
    output.commit(
        {
            "mints": Replace(
                upsert_by_key(catalog["mints"], Loader(catalog).mints(documents))
            )
        }
    )
    return with_stored_id(output["mints"], catalog["mints"]).select(
        "id", "stored_id", "api_mint_id", "name"
    )


def assign_coin_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate id of every coin in the documents.

    Existing coins keep their ids. New coins get increasing ids, ordered by the path of their first loadable document.
    New ids start above every id referenced by a link or relation, so a dangling foreign key can never match a new coin.
    The assignment is deterministic for the same input tables.
    """
    coin_ids = Loader(Warehouse(spark, data_dir)).coin_ids(
        filter_loadable(read_documents(spark, data_dir))
    )
    return coin_ids.selectExpr(
        "first.api_id", "id", "stored.id AS stored_id", "arrival_no"
    )


def link_coin_mints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every coin-mint pair in the documents, resolved by key or by name, with a flag for new links.

    Superseded documents are included, and links are never deleted. ``stored_mint_id`` is null for mints inserted by
    this load.
    """
    catalog = Warehouse(spark, data_dir)
    output = Warehouse.side_output(spark, out_dir, data_dir)
    documents = filter_loadable(read_documents(spark, data_dir))
    documents = materialize(
        documents.select("path", "api_id", "title", "issuer", "mints")
    )
    loader = Loader(catalog)
    mint_updates, coin_ids = run_concurrently(
        spark, lambda: loader.mints(documents), lambda: loader.coin_ids(documents)
    )
    links = materialize(loader.links(documents, coin_ids, mint_updates))
    output.commit(
        {
            "mints": Replace(upsert_by_key(catalog["mints"], mint_updates)),
            "coin_mints": Replace(
                catalog["coin_mints"].unionByName(
                    links.filter("added").select(COIN_MINTS.columns)
                )
            ),
        }
    )
    links_with_mints = with_stored_id(
        links.withColumnRenamed("mint_id", "id").join(output["mints"], "id"),
        catalog["mints"],
    )
    return links_with_mints.selectExpr(
        "api_id",
        "stored_id AS stored_mint_id",
        "api_mint_id",
        "name AS mint_name",
        "added",
    )


def audit_new_coins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the audit rows that a load adds: one per inserted coin and none for updates.

    ``notes`` quotes the title from the coin's first document. ``coin_audit`` is written with both existing and new rows.
    """
    catalog = Warehouse(spark, data_dir)
    output = Warehouse.side_output(spark, out_dir, data_dir)
    loader = Loader(catalog)
    coin_ids, last_audit_id = run_concurrently(
        spark,
        lambda: loader.coin_ids(filter_loadable(read_documents(spark, data_dir))),
        lambda: get_id_high_water_mark(catalog, "coin_audit"),
    )
    new_audit_rows = loader.audit(coin_ids, last_audit_id)
    output.commit(
        {"coin_audit": Replace(catalog["coin_audit"].unionByName(new_audit_rows))}
    )
    return new_audit_rows.select("coin_api_id", "id", "action", "action_time", "notes")
