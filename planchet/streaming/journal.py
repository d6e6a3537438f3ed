"""Exactly-once commits of streaming micro-batches to warehouse tables.

Structured Streaming tracks incoming files, parses them, deduplicates rows and appends each micro-batch to a Parquet
journal, all exactly once. Each journalled batch is then merged into the tables by regular batch operators, in a commit
that also records the next batch id. A failure at any point neither loses nor duplicates data, a batch is parsed once
however many tables it updates, and unlike ``foreachBatch`` this needs no callback port in the Python process.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from planchet.operators.rows import union_all
from planchet.schemas import TABLES
from planchet.session import overridden
from planchet.sources.folders import HadoopFolder
from planchet.sources.landing import repartition_if_small
from planchet.sources.scratch import temporary_scratch
from planchet.sources.warehouse import Append, Changes, Replace, Warehouse

# Without compaction, the file sink logs each batch's files separately and never rewrites the list of all earlier files.
_NO_LOG_COMPACTION_SETTINGS = {
    "spark.sql.streaming.fileSink.log.compactInterval": str(2**31 - 1)
}
_POLL_SECONDS = 1


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum number of files per micro-batch and the trigger interval, such as ``"5 minutes"``.

    If ``every`` is not set, the job processes all files available at startup and then stops.
    """

    files_per_batch: int = 1000
    every: str | None = None


def build_stream_reader(
    spark: SparkSession, trigger: TriggerConfig
) -> DataStreamReader:
    """Build a file stream reader. Raises ``maxFileAge``, as Spark otherwise skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream ``<name>.parquet``, a single file or a growing directory, using the table's declared schema."""
    folder = Warehouse(spark, data_dir).delivered_in(name)
    if folder is None:
        raise FileNotFoundError(f"There is no {name}.parquet in {data_dir}")
    # Spark can only stream a single file if its path is a glob pattern.
    source = (
        f"{{{name}.parquet}}"
        if folder.is_file(f"{name}.parquet")
        else f"{name}.parquet"
    )
    return (
        build_stream_reader(spark, trigger)
        .schema(TABLES[name].ddl)
        .parquet(folder / source)
    )


def stream_table_for_parsing(
    spark: SparkSession,
    data_dir: str,
    name: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Like :func:`stream_table`, but repartition small inputs to parallelize downstream JSON parsing."""
    stream_df = stream_table(spark, data_dir, name, trigger)
    return repartition_if_small(
        stream_df, *TABLES[name].key, scan=Warehouse(spark, data_dir)[name]
    )


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    merge: Callable[[DataFrame], Changes],
    trigger: TriggerConfig = TriggerConfig(),
) -> None:
    """Run the stream and commit ``merge(batch)`` to ``warehouse`` for each micro-batch not yet applied.

    ``name`` identifies the stream's journal, checkpoint and progress within the warehouse directory.
    """
    spark = warehouse.spark
    journal = HadoopFolder(
        warehouse.spark, warehouse.folder / f"streams/{name}/journal"
    )
    batch_id = warehouse.progress.get(name, 0)

    def commit_batch(files: list[str]) -> None:
        with temporary_scratch(spark):
            warehouse.commit(
                merge(spark.read.schema(stream_df.schema).parquet(*files)),
                {name: batch_id},
            )

    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.folder / f"streams/{name}/checkpoint"
    )
    writer = writer.trigger(
        **(
            {"processingTime": trigger.every}
            if trigger.every
            else {"availableNow": True}
        )
    )
    with overridden(spark, _NO_LOG_COMPACTION_SETTINGS):
        query = writer.start(journal.location, "parquet")
    try:
        is_terminated = False
        while not is_terminated:
            is_terminated = query.awaitTermination(_POLL_SECONDS)
            while (files := _get_batch_files(journal, batch_id)) is not None:
                batch_id += 1
                commit_batch(files)
    finally:
        query.stop()
    if name not in warehouse.progress:
        # No data has arrived yet, so commit an empty batch to create the tables.
        commit_batch([])


def _get_batch_files(journal: HadoopFolder, batch_id: int) -> list[str] | None:
    """Return a micro-batch's output files, or None if it is incomplete. The sink log omits files from failed tasks."""
    if not journal.exists(f"_spark_metadata/{batch_id}"):
        return None
    _, *entries = journal.read_text(f"_spark_metadata/{batch_id}").splitlines()
    return [unquote(json.loads(entry)["path"]) for entry in entries]


@dataclass(frozen=True)
class RunningAggregate:
    """Running aggregates grouped by ``key`` and stored in the table ``name``.

    Each measure maps a column to an aggregate function that can be reapplied to its partial results, such as ``F.sum``,
    ``F.min`` or ``F.max``. This makes the result independent of batch order and batch boundaries.
    """

    name: str
    key: Sequence[str]
    measures: Mapping[str, Callable[[str], Column]]

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *(
                agg_func(column).alias(column)
                for column, agg_func in self.measures.items()
            )
        )

    def append(self, batch_df: DataFrame) -> Changes:
        """Append a batch's partial aggregates without reading earlier batches; :meth:`read` combines them."""
        return {self.name: Append(self.reduce(batch_df))}

    def fold(self, warehouse: Warehouse, batch_df: DataFrame) -> Changes:
        """Merge a batch into the aggregates and overwrite the table. Suits small tables, such as one row per hour."""
        existing_dfs = (
            [warehouse[self.name]] if self.name in warehouse.committed else []
        )
        return {
            self.name: Replace(
                self.reduce(union_all([self.reduce(batch_df), *existing_dfs]))
            )
        }

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.reduce(warehouse[self.name])
