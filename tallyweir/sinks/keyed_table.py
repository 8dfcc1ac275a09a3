"""Mutable table sink for serving tables and persisted job state."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Collection, Iterator, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from tallyweir.functions import named_columns
from tallyweir.sinks.folder import Folder, empty_dataframe

COMMITS_DIR = "_commits"
# Number of recent versions a writer retains for in-flight readers.
RETAINED_VERSIONS = 5


class KeyedTable:
    """A versioned Parquet table in which each batch rewrites only the affected partitions.

    A batch writes those partitions to a new directory, then a small commit file that maps every
    partition to its current location. The commit also records the batch ID, so replayed batches
    are skipped. ``partition_by`` must be a non-null, low-cardinality column, such as a date;
    partitions are identified by its string value. ``rebalance`` adds a shuffle to reduce the
    number of files per partition, and can be disabled for tables with large partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._empty = empty_dataframe(spark, schema)
        self._partition_by = partition_by
        self._rebalance = rebalance
        self._recently_used: deque[set[str]] = deque(maxlen=RETAINED_VERSIONS)

    def has(self, batch: int | str) -> bool:
        """Return whether a batch has been committed."""
        return self._version_of(batch) is not None

    def version(self) -> int:
        """Return the number of commits.

        Uses exponential search because a long-running job has too many commits to list.
        """
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._has_version(n)
        )

    def locations(self, before: int | str | None = None) -> dict[str, str]:
        """Map each partition to its relative path, optionally as of just before a given batch."""
        # Get the latest version first, as another thread may commit this batch between the lookups.
        version = self.version()
        if before is not None and (batch_version := self._version_of(before)):
            version = batch_version - 1
        return self._commit_of(version)["locations"] if version else {}

    def read(
        self, partitions: Collection[str] | None = None, before: int | str | None = None
    ) -> DataFrame:
        """Read the table or selected partitions.

        Pass the current batch ID as ``before`` so that a retry reads the same snapshot.
        """
        return self._read(self.locations(before), partitions)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        if self._partition_by is None:
            return {""}
        values = df.select(self._partition_by).distinct()
        return {
            value
            for (value,) in values.selectExpr(f"string({self._partition_by})").collect()
        }

    def changed_by(self, batch: int | str) -> set[str]:
        """Return the partitions written by ``batch`` or any later commit."""
        previous = self.locations(before=batch)
        return {
            name for name, loc in self.locations().items() if previous.get(name) != loc
        }

    def rows_changed_by(self, batch: int | str) -> DataFrame:
        """Return the rows inserted or updated by ``batch`` or any later commit."""
        partitions = self.changed_by(batch)
        if not partitions & self.locations(before=batch).keys():
            return self.read(partitions)
        return self.read(partitions).exceptAll(self.read(partitions, before=batch))

    def replace(
        self, df: DataFrame, batch: int | str, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others in ``partitions``."""
        if not self.has(batch):
            retained = {
                key: loc
                for key, loc in self.locations().items()
                if key not in partitions
            }
            self._commit(df, batch, retained)

    def merge(
        self, changes: DataFrame, batch: int | str, keys: Sequence[str], **aggs: str
    ) -> None:
        """Upsert by ``keys``. ``aggs`` maps each non-key column to a SQL aggregate expression."""
        if self.has(batch):
            return
        locations = self.locations()
        existing = self._read(
            locations, self.partitions_of(changes) if locations else ()
        )
        combined = existing.unionByName(changes.to(self._empty.schema))
        self._commit(
            combined.groupBy(*keys).agg(*named_columns(**aggs)), batch, locations
        )

    def upsert(
        self, changes: DataFrame, batch: int | str, keys: Sequence[str], newest: str
    ) -> None:
        """Upsert whole rows by ``keys``, keeping the row with the highest value in ``newest``."""
        value_cols = [col for col in self._empty.columns if col not in keys]
        self.merge(
            changes,
            batch,
            keys,
            **{col: f"max_by({col}, {newest})" for col in value_cols},
        )

    def sizes(self) -> dict[str, int]:
        """Return the size of each partition in bytes."""
        return {name: self._folder.size(loc) for name, loc in self.locations().items()}

    def superseded(self) -> list[str]:
        """Return the data directories that the current version does not reference."""
        data_dirs = [name for name in self._folder.names() if name.startswith("v")]
        return [self._folder / name for name in self._unused_in(data_dirs)]

    def vacuum(self) -> None:
        """Immediately delete the superseded directories written by this instance."""
        for name in self._unused_in(list(self._folder.own_names)):
            self._folder.remove_own(name)

    def _unused_in(self, data_dirs: Sequence[str]) -> Iterator[str]:
        referenced_paths = set(self.locations().values())
        referenced_roots = {loc.partition("/")[0] for loc in referenced_paths}
        for root in data_dirs:
            if root not in referenced_roots:
                yield root
            elif root not in referenced_paths:
                paths = (
                    f"{root}/{name}" for name in self._folder.names(root) if "=" in name
                )
                yield from (path for path in paths if path not in referenced_paths)

    def _has_version(self, version: int) -> bool:
        return self._folder.exists(f"{COMMITS_DIR}/{version}")

    def _commit_of(self, version: int) -> dict:
        return json.loads(self._folder.read_text(f"{COMMITS_DIR}/{version}"))

    def _version_of(self, batch: int | str) -> int | None:
        """Return the version that ``batch`` both claimed and committed, if any."""
        for version in map(int, self._folder.names(_batch_claims_path(batch))):
            if self._has_version(version) and self._commit_of(version)["batch"] == str(
                batch
            ):
                return version
        return None

    def _read(
        self, locations: dict[str, str], partitions: Collection[str] | None
    ) -> DataFrame:
        paths = [
            self._folder / loc
            for name, loc in locations.items()
            if partitions is None or name in partitions
        ]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def _commit(
        self, df: DataFrame, batch: int | str, base_locations: dict[str, str]
    ) -> None:
        version = self.version() + 1
        data_dir = self._folder.new_name(f"v{version}-")
        locations = base_locations | self._write(df.to(self._empty.schema), data_dir)
        commit_json = json.dumps({"batch": str(batch), "locations": locations})
        self._folder.write_text(f"{data_dir}/_commit", commit_json)
        self._folder.make(f"{_batch_claims_path(batch)}/{version}")
        self._folder.rename(f"{data_dir}/_commit", f"{COMMITS_DIR}/{version}")
        self._release_outdated(base_locations, locations)

    def _write(self, df: DataFrame, data_dir: str) -> dict[str, str]:
        if self._partition_by is None:
            df.write.parquet(self._folder / data_dir)
            return {"": data_dir}
        # Partition by a copy of the column so the original stays in the data files, which lets
        # directories from different versions be read as one table.
        partition_col = f"by_{self._partition_by}"
        output_df = df.selectExpr("*", f"{self._partition_by} AS {partition_col}")
        if self._rebalance:
            output_df = output_df.hint("rebalance", partition_col)
        output_df.write.parquet(self._folder / data_dir, partitionBy=partition_col)
        return {
            unquote(name.partition("=")[2]): f"{data_dir}/{name}"
            for name in self._folder.names(data_dir)
            if name.startswith(partition_col)
        }

    def _release_outdated(self, old: dict[str, str], new: dict[str, str]) -> None:
        """Delete directories written by this instance that no retained version references."""
        old_dirs, new_dirs = (
            {loc.partition("/")[0] for loc in locs.values()} for locs in (old, new)
        )
        self._recently_used.append(new_dirs)
        for expired_dir in self._folder.own_names.difference(
            old_dirs, *self._recently_used
        ):
            self._folder.remove_own(expired_dir)


def _batch_claims_path(batch: int | str) -> str:
    return f"_claims/batch={quote(str(batch), safe='')}"
