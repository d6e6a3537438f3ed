"""End-to-end load jobs: loading into an existing catalogue, bootstrapping a new one, and resumable chunked loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from planchet.operators.audit import with_audit_count
from planchet.operators.documents import (
    VERDICT_OK,
    filter_loadable,
    parse_documents,
    read_documents,
    filter_rejected,
)
from planchet.operators.ids import get_id_high_water_mark
from planchet.operators.incremental import IncrementalLoader
from planchet.operators.ledger import LOAD_LOG, log_files, unloaded
from planchet.operators.loader import Loader
from planchet.operators.ordering import with_row_number
from planchet.operators.rows import create_empty_dataframe
from planchet.plans.reports.summaries import totals_by_issuer
from planchet.schemas import CATALOG_TABLES
from planchet.session import run_concurrently
from planchet.sources.landing import read_landing_for_parsing
from planchet.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    temporary_scratch,
)
from planchet.sources.warehouse import Replace, Warehouse

# A chunked load commits only at multiples of this many documents, and at the end.
COMMIT_BATCH_SIZE = 100
# Every commit reads the catalogue's keys, so by default a load makes only about this many commits, regardless of size.
NUM_COMMITS = 3


def load_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the landed documents into the catalogue and return every coin with its load outcome.

    ``landing`` is a directory containing either ``type_*.json`` files or a ``type_files`` table, and defaults to
    ``data_dir``. Issuers, coins, mints, links and audit rows are committed together, along with ``quarantined_files``
    and ``face_value_warnings``. The load is idempotent: reloading the same files changes no table. With ``strict``, a
    rejected file fails the job before anything is committed.
    """
    catalog = Warehouse.output(spark, out_dir, data_dir)
    outcomes_path = new_scratch_path(spark)
    with temporary_scratch(spark):
        documents = materialize(read_documents(spark, landing or data_dir))
        if strict and (rejected_count := filter_rejected(documents).count()):
            raise ValueError(
                f"{rejected_count} type files cannot be loaded; validate_documents lists them"
            )
        load = Loader(catalog).prepare(documents)
        loaded_coins, _ = run_concurrently(
            spark,
            lambda: materialize(load.coins, outcomes_path),
            lambda: catalog.commit(load.changes),
        )

    issuers = catalog["issuers"].selectExpr(
        "id AS issuer_id", "api_code AS issuer_code", "name AS issuer_name"
    )
    outcome = (
        when(col("inserted"), "inserted")
        .when(~col("inserted"), "updated")
        .otherwise("kept")
    )
    coins = (
        catalog["coins"]
        .join(issuers, "issuer_id", "left")
        .join(loaded_coins, "api_id", "left")
    )
    coins = coins.withColumn("outcome", outcome).select(
        "api_id",
        "outcome",
        "title",
        "issuer_code",
        "issuer_name",
        "min_year",
        "max_year",
        "weight",
        "tags",
    )
    return with_audit_count(coins, catalog["coin_audit"], "audit_rows")


def bootstrap_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a catalogue from scratch using only the landed documents, and return a summary per issuer.

    The six tables are created empty and then loaded as usual. If later documents reassign all of an issuer's coins,
    the issuer is retained with a ``coin_count`` of 0.
    """
    catalog = Warehouse.output(spark, out_dir)
    catalog.commit(
        {
            name: Replace(create_empty_dataframe(spark, table))
            for name, table in CATALOG_TABLES.items()
            if name not in catalog
        }
    )
    with temporary_scratch(spark):
        catalog.commit(
            Loader(catalog)
            .prepare(materialize(read_documents(spark, data_dir)))
            .changes,
            whole=True,
        )
    issuers = catalog["issuers"].selectExpr(
        "id AS issuer_id", "api_code", "name AS issuer_name"
    )
    report = issuers.join(totals_by_issuer(catalog["coins"]), "issuer_id", "left")
    return report.fillna({"coin_count": 0, "demonetized_count": 0}).drop("issuer_id")


def resume_load(
    catalog: Warehouse,
    files: DataFrame,
    chunk: int | None,
    commits: int = NUM_COMMITS,
    share: float = 1,
) -> None:
    """Load the landed ``files`` that are not yet in the catalogue's ``load_log``, in path order over several commits.

    Each commit covers ``chunk`` loadable documents and writes the table changes together with the log entries for its
    files. If ``chunk`` is None, it is set to a multiple of ``COMMIT_BATCH_SIZE`` that gives about ``commits`` commits.
    If ``share`` is below 1, the attempt stops after that fraction of the documents, rounded down to a multiple of
    ``COMMIT_BATCH_SIZE``.
    """
    if chunk is not None and (chunk <= 0 or chunk % COMMIT_BATCH_SIZE):
        raise ValueError(f"chunk must be a positive multiple of {COMMIT_BATCH_SIZE}")
    attempt = catalog.progress.get("load_attempts", 0) + 1
    prev_end_path = ""
    catalog.commit({}, {"load_attempts": attempt})
    with temporary_scratch(catalog.spark):
        documents, loadable_count = materialize_with_count(
            parse_documents(unloaded(catalog, files)),
            count_if(col("verdict") == VERDICT_OK),
        )
        chunk = chunk or COMMIT_BATCH_SIZE * (
            loadable_count // (commits * COMMIT_BATCH_SIZE) + 1
        )
        for commit_no, end_path in enumerate(
            _find_commit_boundaries(documents, loadable_count, chunk, share), 1
        ):
            batch, prev_end_path = (
                documents.filter(
                    (col("path") > prev_end_path) & (col("path") <= end_path)
                ),
                end_path,
            )
            catalog.commit(
                IncrementalLoader(catalog).prepare(batch).changes
                | log_files(batch, attempt, commit_no)
            )


def _find_commit_boundaries(
    documents: DataFrame, loadable_count: int, chunk: int, share: float
) -> list[str]:
    """Return the last path of each commit, in order."""
    if share >= 1:
        return [
            *_get_paths_by_row_number(
                documents, list(range(chunk, loadable_count, chunk))
            ),
            documents.agg(F.max("path")).first()[0] or "",
        ]
    limit = int(loadable_count * share) // COMMIT_BATCH_SIZE * COMMIT_BATCH_SIZE
    return _get_paths_by_row_number(
        documents, [*range(chunk, limit, chunk), limit] if limit else []
    )


def _get_paths_by_row_number(documents: DataFrame, row_numbers: list[int]) -> list[str]:
    """Return the paths of the loadable documents at the given row numbers, ordered by path."""
    if not row_numbers:
        return []
    numbered_paths = with_row_number(
        filter_loadable(documents).select("path"), ["path"], "document_no"
    )
    return sorted(
        row.path
        for row in numbered_paths.filter(col("document_no").isin(row_numbers)).collect()
    )


def load_catalog_in_chunks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
    chunk: int | None = None,
) -> DataFrame:
    """Incrementally load the files not yet loaded into ``out_dir`` and return one row per commit.

    Each commit covers ``chunk`` documents, or about a third of them by default. Rerun the job after an interruption or
    when new files land. A late-arriving file is loaded regardless of its path, but does not overwrite data from a file
    whose path sorts later.
    """
    catalog = Warehouse.output(spark, out_dir, data_dir)
    resume_load(catalog, read_landing_for_parsing(spark, landing or data_dir), chunk)
    return (
        filter_loadable(catalog[LOAD_LOG])
        .groupBy("attempt", "commit_no")
        .agg(
            count("*").alias("documents"),
            F.min("path").alias("first_path"),
            F.max("path").alias("last_path"),
        )
    )


def load_catalog_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk: int | None = None,
) -> DataFrame:
    """Simulate failure recovery: stop a chunked load halfway, resume it from its saved progress, and report per coin.

    Each row shows the attempts that committed the coin's first and last documents, its title at the interruption and
    at the end, and the number of audit rows added.
    """
    interrupted_catalog = Warehouse.output(spark, out_dir, data_dir)
    last_audit_id = get_id_high_water_mark(interrupted_catalog, "coin_audit")
    resume_load(
        interrupted_catalog,
        read_landing_for_parsing(spark, data_dir),
        chunk,
        commits=1,
        share=0.5,
    )

    catalog = Warehouse(spark, interrupted_catalog.location)
    titles_at_stop = catalog["coins"].selectExpr("api_id", "title AS title_at_stop")
    resume_load(catalog, read_landing_for_parsing(spark, data_dir), chunk, commits=1)

    attempts = filter_loadable(catalog[LOAD_LOG]).groupBy("api_id")
    attempts = attempts.agg(
        F.min("attempt").alias("first_attempt"), F.max("attempt").alias("last_attempt")
    )
    coins = attempts.join(catalog["coins"], "api_id").join(
        titles_at_stop, "api_id", "left"
    )
    new_audit_rows = catalog["coin_audit"].filter(col("id") > last_audit_id)
    return with_audit_count(coins, new_audit_rows, "new_audit_rows").select(
        "api_id",
        "first_attempt",
        "last_attempt",
        "title_at_stop",
        "title",
        "new_audit_rows",
    )
