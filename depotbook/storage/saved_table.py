"""A versioned Parquet table that jobs update incrementally across runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotbook.functions.text import quoted
from depotbook.operators.joins import lookup
from depotbook.operators.stacking import empty_dataframe
from depotbook.storage.files import Journal, Location

_VERSION = "table_version"
_TOMBSTONE = "row_withdrawn"


@dataclass(frozen=True)
class _State:
    """Table metadata: the active versions, oldest first, and the number of writes in each."""

    schema: dict
    key: list[str]
    versions: list[int]
    writes: list[int]
    batch_id: int | None


class VersionedTable:
    """A Parquet table with atomic commits.

    Plain Parquet has no ``MERGE``, and overwriting a directory while reading it loses data. Each
    write therefore goes to a new version directory and is committed by a journal entry. A failed
    write leaves the previous snapshot intact, and an update writes only the changed rows.
    Files are never deleted. Concurrent writers are not supported.

    Args:
        folder: The table's root directory. This is the only argument needed for reading.
        key: The columns that ``upsert`` matches on; multiple rows may share a key. Tables without
            a key use ``append`` instead.
        partition_by: The partition columns within each version.
        compact_every: Compact this many versions into one when they hold the same number of
            writes. This tiered compaction keeps the version count low for readers and rewrites
            older rows progressively less often.
    """

    def __init__(
        self,
        folder: Location,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        compact_every: int = 16,
    ):
        self._folder = folder
        self._key = list(key)
        self._partition_by = list(partition_by)
        self._compact_every = compact_every
        self._journal = Journal(folder / "_journal")

    def exists(self) -> bool:
        return self._journal.has_entries()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when replayed after a restart."""
        state = self._state()
        return (
            state is not None
            and state.batch_id is not None
            and batch_id <= state.batch_id
        )

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the result."""
        state = self._state()
        if state is None:
            raise FileNotFoundError(f"no table has been saved at {self._folder.path}")
        df = self._standing(state, state.versions).filter(~F.col(_TOMBSTONE))
        return df.select(*map(quoted, StructType.fromJson(state.schema).names))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame with ``schema`` if there is none."""
        return (
            self.read()
            if self.exists()
            else empty_dataframe(self._folder.spark, schema)
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._add(None, df, None, batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        if self._key:
            raise ValueError("a table with a key takes upserts")
        self._add(self._state(), df, None, batch_id)

    def upsert(
        self,
        df: DataFrame,
        withdraw: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df``, removing all existing rows whose key is in ``df`` or ``withdraw``."""
        if not self._key:
            raise ValueError("a table without a key takes appends")
        state = self._state()
        self._add(state, df, withdraw if state else None, batch_id)

    def unused_folders(self) -> list[str]:
        """Return version directories outside the current snapshot, for retention cleanup."""
        state = self._state()
        unused_versions = set(self._versions_on_disk()) - set(
            state.versions if state else []
        )
        return [self._version_path(version) for version in sorted(unused_versions)]

    def _state(self) -> _State | None:
        entry = self._journal.latest()
        return entry and _State(**entry)

    def _add(
        self,
        base_state: _State | None,
        df: DataFrame,
        withdraw: DataFrame | None,
        batch_id: int | None,
    ) -> None:
        changes_df = df.withColumn(_TOMBSTONE, F.lit(False))
        if withdraw is not None:
            tombstones_df = withdraw.select(*self._key, F.lit(True).alias(_TOMBSTONE))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        versions, writes = (
            (base_state.versions, base_state.writes) if base_state else ([], [])
        )
        versions = [*versions, self._write(changes_df)]
        writes = [*writes, 1]
        fan_in = self._compact_every
        while True:
            state = _State(df.schema.jsonValue(), self._key, versions, writes, batch_id)
            self._journal.record(asdict(state))
            if writes[-fan_in:] != [writes[-1]] * fan_in:
                return
            compacted = self._write(self._standing(state, versions[-fan_in:]))
            versions = [*versions[:-fan_in], compacted]
            writes = [*writes[:-fan_in], sum(writes[-fan_in:])]

    def _write(self, df: DataFrame) -> int:
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        version = max(self._versions_on_disk(), default=0) + 1
        df.write.partitionBy(*self._partition_by).parquet(self._version_path(version))
        return version

    def _standing(self, state: _State, versions: list[int]) -> DataFrame:
        """Merge ``versions``, dropping rows superseded by the same key in a later version."""
        df = self._scan(state, versions)
        if state.key and len(versions) > 1:
            updates_by_key = self._scan(state, versions[1:]).groupBy(state.key)
            latest_versions_df = updates_by_key.agg(F.max(_VERSION).alias("_newest"))
            df = lookup(df, latest_versions_df, state.key, nulls_match=True)
            df = df.filter(F.col(_VERSION) == F.coalesce("_newest", _VERSION))
        return df.drop(_VERSION, "_newest")

    def _scan(self, state: _State, versions: list[int]) -> DataFrame:
        schema = (
            StructType.fromJson(state.schema)
            .add(_TOMBSTONE, "boolean")
            .add(_VERSION, "long")
        )
        reader = self._folder.spark.read.schema(schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*map(self._version_path, versions))

    def _version_path(self, version: int) -> str:
        return f"{self._folder.path}/{_VERSION}={version}"

    def _versions_on_disk(self) -> list[int]:
        prefix = f"{_VERSION}="
        names = self._folder.names()
        return [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]
