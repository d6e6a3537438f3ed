"""A directory of tables with atomic multi-table commits.

Spark writes one table at a time and cannot overwrite a table it is reading, but most jobs here change several tables at
once. Each write therefore goes to a new subdirectory, and a small manifest, written last, lists the subdirectories of
each table. Until then, readers see the previous snapshot; a failed job leaves only unreferenced files::

    coins.parquet              a source table; used until a commit replaces it
    tables/coins/<commit>/     rows written by one commit
    _commits/0000000001.json   the manifest: each table's directories and schema, and the progress of resumable jobs

A warehouse supports one writer at a time. Its files are never overwritten or deleted.

A table with a ``bucket_column`` is bucketed by the first job that has to join changes against the full table, and stays
bucketed from then on. Its wide rows are therefore shuffled only once, and later jobs shuffle only the incoming rows.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import IntegerType, StructField, StructType

from planchet.operators.rows import add_column, upsert_by_key, union_all, update_from
from planchet.schemas import TABLES
from planchet.session import prepare, run_concurrently
from planchet.sources.buckets import read_buckets, write_buckets
from planchet.sources.folders import HadoopFolder
from planchet.sources.parquet import WRITE_OPTIONS
from planchet.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Once a table spans this many directories, its next change compacts it into one.
MAX_FOLDERS = 64

_MIN_BUCKET_BYTES = 16 << 20


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``. ``buckets`` sets the bucket count; by default, existing bucketing is kept."""

    rows: DataFrame
    format: str = "parquet"
    buckets: int | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Replace existing rows with a matching key and insert the rest. ``rows`` must be unique by key.

    ``keys`` is an optional materialized table with the same keys. Spark has size statistics for it, and if it is small,
    can merge the rows into a wide table without shuffling that table.
    """

    rows: DataFrame
    key: Sequence[str] = ("id",)
    keys: DataFrame | None = None


@dataclass(frozen=True)
class Update:
    """Set ``values`` on rows that match ``source``, which must be unique by key, and insert the ``new`` rows."""

    source: DataFrame
    key: Sequence[str]
    values: Mapping[str, Column]
    new: DataFrame | None = None


@dataclass(frozen=True)
class AddColumn:
    """Add a column that is null in existing rows, without rewriting any data."""

    name: str
    type: str
    after: str


Change = Replace | Append | Upsert | Update | AddColumn
Changes = dict[str, Change]


@dataclass(frozen=True)
class _TableLayout:
    """A table's manifest entry: base data in ``parts`` and optionally the source table, merged on read with ``patches``."""

    schema: dict
    parts: list[str]
    format: str = "parquet"
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    extends_delivered: bool = False
    buckets: int = 0


class Warehouse:
    """A snapshot of the tables in a directory at its latest commit, or at commit number ``version``.

    Tables missing from the directory are read from ``origin``, which is never written to. Commits record the origin and
    its version, so one job's output directory is a complete and stable input for the next.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        origin: str | None = None,
        version: int | None = None,
    ):
        self.spark = prepare(spark)
        self.folder = HadoopFolder(spark, location)
        if version is None:
            version = int(
                (self.folder.last_match("_commits/*.json") or "0").removesuffix(".json")
            )
        manifest = (
            json.loads(self.folder.read_text(_manifest_path(version)))
            if version
            else {}
        )
        self.version = version
        self.progress: dict = manifest.get("progress", {})
        self._layouts = {
            name: _TableLayout(**layout)
            for name, layout in manifest.get("tables", {}).items()
        }
        self._opened: dict[str, DataFrame] = {}
        if origin is not None and HadoopFolder(spark, origin).location != self.location:
            self._origin = Warehouse(spark, origin)
        else:
            self._origin = (
                Warehouse(spark, **manifest["origin"])
                if manifest.get("origin")
                else None
            )

    @classmethod
    def output(
        cls, spark: SparkSession, out_dir: str | None, origin: str | None = None
    ) -> Warehouse:
        """Open a job's output warehouse at ``out_dir``, or in a new scratch directory if none is given."""
        return cls(spark, out_dir or new_scratch_path(spark), origin)

    @classmethod
    def side_output(
        cls, spark: SparkSession, out_dir: str | None, data_dir: str
    ) -> Warehouse:
        """Like :meth:`output`, but for a job that must not replace the tables in ``data_dir``."""
        output = cls.output(spark, out_dir)
        if output.location == HadoopFolder(spark, data_dir).location:
            raise ValueError("This job cannot run in place; choose another out_dir")
        return output

    @property
    def location(self) -> str:
        return self.folder.location

    @property
    def committed(self) -> list[str]:
        """The names of the tables committed to this warehouse."""
        return list(self._layouts)

    def __contains__(self, name: str) -> bool:
        return self._holds(name) or (self._origin is not None and name in self._origin)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table. The DataFrame is memoized so that its files are listed only once."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def delivered_in(self, name: str) -> HadoopFolder | None:
        """Return the directory (this one or an origin) containing ``<name>.parquet``, where new source files arrive."""
        if self.folder.exists(f"{name}.parquet"):
            return self.folder
        return self._origin.delivered_in(name) if self._origin else None

    def buckets(self, name: str) -> int:
        """Return a table's current or planned bucket count: one per shuffle partition, capped by the table's size."""
        if not _get_bucket_column(name):
            return 0
        if stored_buckets := self._stored_buckets(name):
            return stored_buckets
        # Each bucket is one task and buckets are evenly sized, so use a multiple of the core count.
        num_cores = self.spark.sparkContext.defaultParallelism
        max_buckets = num_cores * max(
            1, estimated_bytes(self[name]) // (num_cores * _MIN_BUCKET_BYTES)
        )
        return min(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), max_buckets
        )

    def in_buckets(self, name: str, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match a table's bucketing, if any. Spark skips the shuffle if they already match."""
        return (
            rows.repartition(num_buckets, _get_bucket_column(name))
            if (num_buckets := self.buckets(name))
            else rows
        )

    def commit(
        self,
        changes: Changes,
        progress: Mapping[str, object] | None = None,
        whole: bool = False,
        verify: Callable[[str, DataFrame], None] | None = None,
    ) -> None:
        """Stage all changes, then commit them atomically together with the given ``progress`` entries.

        Appends, upserts and updates write only the affected rows. The full table is rewritten instead if ``whole`` is
        set, or if it has so far been read from the origin. ``verify`` is called with each staged table as read back,
        and may raise to abort the entire commit.
        """

        def stage_and_verify(name: str, change: Change) -> _TableLayout:
            layout = self._stage(name, change, whole)
            if verify:
                verify(name, self._read(name, layout))
            return layout

        staged_layouts = run_concurrently(
            self.spark,
            *(
                partial(stage_and_verify, name, change)
                for name, change in changes.items()
            ),
        )
        layouts = self._layouts | dict(zip(changes, staged_layouts))
        manifest = {
            "origin": (
                {"location": self._origin.location, "version": self._origin.version}
                if self._origin
                else None
            ),
            "progress": {**self.progress, **(progress or {})},
            "tables": {name: asdict(layout) for name, layout in layouts.items()},
        }
        self.folder.publish_text(_manifest_path(self.version + 1), json.dumps(manifest))
        self.version, self.progress, self._layouts = (
            self.version + 1,
            manifest["progress"],
            layouts,
        )
        self._opened = {
            name: df for name, df in self._opened.items() if name not in changes
        }
        logger.info(
            "Commit %d in %s changed: %s",
            self.version,
            self.location,
            ", ".join(changes) or "only progress",
        )

    def changed(
        self, name: str, change: Append | Upsert | Update | AddColumn
    ) -> DataFrame:
        """Return the full table with a change applied, without committing it."""
        target_df = self.in_buckets(name, self[name])
        if isinstance(change, AddColumn):
            return add_column(target_df, change.name, change.type, change.after)
        if isinstance(change, Update):
            updated_df = update_from(
                target_df, change.source, change.key, change.values
            )
            return (
                updated_df
                if change.new is None
                else updated_df.union(
                    self.in_buckets(name, change.new.to(target_df.schema))
                )
            )
        source_df = self.in_buckets(name, change.rows.to(target_df.schema))
        return (
            target_df.union(source_df)
            if isinstance(change, Append)
            else upsert_by_key(target_df, source_df, change.key, change.keys)
        )

    def unused_folders(self) -> list[str]:
        """List the table directories this commit does not reference: superseded, or from failed or running jobs."""
        referenced_dirs = {
            self.folder / name
            for layout in self._layouts.values()
            for name in layout.parts + layout.patches
        }
        return sorted(set(self.folder.matches("tables/*/*")) - referenced_dirs)

    def _holds(self, name: str) -> bool:
        return name in self._layouts or self.folder.exists(f"{name}.parquet")

    def _open(self, name: str) -> DataFrame:
        if name in self._layouts:
            return self._read(name, self._layouts[name])
        if self._origin is not None and not self._holds(name):
            return self._origin[name]
        return self._read_delivered(name)

    def _read_delivered(self, name: str) -> DataFrame:
        """Read a source table. A declared schema determines the columns and their order, even for partitioned data."""
        location = self.folder / f"{name}.parquet"
        if name not in TABLES:
            return self.spark.read.parquet(location)
        return (
            self.spark.read.schema(TABLES[name].ddl)
            .parquet(location)
            .selectExpr(TABLES[name].columns)
        )

    def _read(self, name: str, layout: _TableLayout) -> DataFrame:
        def scan(subdirs: list[str], fields: list[StructField]) -> DataFrame:
            return self.spark.read.load(
                [self.folder / subdir for subdir in subdirs],
                layout.format,
                StructType(fields),
            )

        schema = StructType.fromJson(layout.schema)
        if layout.buckets:
            base_df = read_buckets(
                self.spark,
                self.folder / layout.parts[0],
                schema,
                _get_bucket_column(name),
                layout.buckets,
            )
        else:
            part_dfs = [scan(layout.parts, schema.fields)] if layout.parts else []
            base_df = union_all(
                [self._read_delivered(name).to(schema), *part_dfs]
                if layout.extends_delivered
                else part_dfs
            )
        if not layout.patches:
            return base_df
        patches_df = scan(
            layout.patches, [*schema.fields, StructField("_commit", IntegerType())]
        )
        latest_df = (
            patches_df.repartition(layout.buckets, _get_bucket_column(name))
            if layout.buckets
            else patches_df
        )
        if len(layout.patches) > 1:
            # Each patch has at most one row per key, so window partitions stay below MAX_FOLDERS rows.
            recency_rank = row_number().over(
                Window.partitionBy(*layout.key).orderBy(desc("_commit"))
            )
            latest_df = latest_df.withColumn("_age", recency_rank).filter("_age = 1")
        return upsert_by_key(base_df, latest_df, layout.key, keys=patches_df)

    def _stored_buckets(self, name: str) -> int:
        if name in self._layouts:
            return self._layouts[name].buckets
        return (
            self._origin._stored_buckets(name)
            if self._origin and not self._holds(name)
            else 0
        )

    def _stage(self, name: str, change: Change, whole: bool) -> _TableLayout:
        """Write one change without making it visible to readers, and return the table's new layout."""
        if isinstance(change, Replace):
            num_buckets = change.buckets or self._stored_buckets(name)
            df = (
                change.rows.repartition(num_buckets, _get_bucket_column(name))
                if num_buckets
                else change.rows
            )
            return self._rewrite(name, df, change.format, num_buckets)
        if name not in self and isinstance(change, Append | Upsert):
            return self._rewrite(name, change.rows)

        target_df = self[name]
        layout = self._layouts.get(name) or _TableLayout(
            target_df.schema.jsonValue(), [], extends_delivered=True
        )
        needs_rewrite = len(layout.parts + layout.patches) >= MAX_FOLDERS or (
            layout.buckets and isinstance(change, Append)
        )
        if whole or needs_rewrite or not self._holds(name):
            return self._rewrite(
                name, self.changed(name, change), layout.format, self.buckets(name)
            )
        if isinstance(change, AddColumn):
            return replace(layout, schema=self.changed(name, change).schema.jsonValue())
        if isinstance(change, Append):
            part_dir = self._write(
                name, change.rows.to(target_df.schema), layout.format
            )
            return replace(layout, parts=[*layout.parts, part_dir])

        if isinstance(change, Update):
            df = update_from(
                target_df, change.source, change.key, change.values, "inner"
            )
            df = df if change.new is None else df.union(change.new.to(target_df.schema))
        else:
            df = change.rows.to(target_df.schema)
        patch_dir = self._write(
            name, df.withColumn("_commit", lit(self.version + 1)), layout.format
        )
        return replace(
            layout, patches=[*layout.patches, patch_dir], key=list(change.key)
        )

    def _rewrite(
        self, name: str, rows: DataFrame, file_format: str = "parquet", buckets: int = 0
    ) -> _TableLayout:
        part_dir = self._write(name, rows, file_format, buckets)
        return _TableLayout(
            rows.schema.jsonValue(), [part_dir], file_format, buckets=buckets
        )

    def _write(
        self, name: str, rows: DataFrame, file_format: str, buckets: int = 0
    ) -> str:
        part_dir = f"tables/{name}/{self.version + 1}-{uuid.uuid4().hex[:12]}"
        if buckets:
            write_buckets(
                rows, self.folder / part_dir, _get_bucket_column(name), buckets
            )
        else:
            rows.write.save(self.folder / part_dir, file_format, **WRITE_OPTIONS)
        return part_dir


def estimated_bytes(scan: DataFrame) -> int:
    """Return the size of the files a scan reads, from the optimized plan's statistics."""
    return int(str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_bucket_column(name: str) -> str | None:
    return TABLES[name].bucket_column if name in TABLES else None


def _manifest_path(version: int) -> str:
    return f"_commits/{version:010d}.json"
