"""Idempotent upserts on plain Parquet, which has neither ``MERGE`` nor transactions.

Spark writes each change to a new directory. A small version file then commits it by listing the
table's directories and applied changes. A failure at any point therefore leaves either the old or
the new version, and replayed changes are skipped. Concurrent writers are not supported.

A change stores only the keys it affects, as a new delta *layer* in each affected partition. Layers
are merged on read and compacted by size, so a small batch never rewrites a large table.
"""

import json
import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions import times
from viewrank.operators.joins import LEAST_SALTS, semi_join, salt
from viewrank.operators.merges import get_latest_by_key, upsert_by_key, sum_by_key
from viewrank.sources.changes import Change
from viewrank.sources.files import HadoopFileSystem, ManagedFolder, stage
from viewrank.sources.layouts import TableLayout, Partitioning
from viewrank.sources.parquet import read_files, write_files

logger = logging.getLogger(__name__)

# Maximum number of layers in a partition before the newest ones are compacted.
MAX_LAYERS = 8
# Grace period for readers of older versions before a running job deletes its unused directories.
RETENTION_SECONDS = 3600
# Staged data with more partitions than this is rebalanced into fewer files before the commit.
_FILES_PER_TASK = 8

MergeRule = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]
# Maps each partition to its layer directories, oldest first.
PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class _Version:
    number: int
    key: list[str]
    partitioning: str
    folders: PartitionFolders = field(default_factory=dict)
    changes: dict[str, int] = field(default_factory=dict)
    # If true, values are summed across layers; otherwise the latest layer's row wins for each key.
    additive: bool = True

    def writes(self) -> set[str]:
        return {
            layer.split("/")[0] for layers in self.folders.values() for layer in layers
        }

    def only(self, names: Collection[str]) -> "_Version":
        return replace(
            self, folders={p: dirs for p, dirs in self.folders.items() if p in names}
        )


class ParquetTable:
    """A versioned table stored in a directory. Plain Parquet files are supported read-only."""

    def __init__(self, spark: SparkSession, location: str, layout: TableLayout) -> None:
        self.layout = layout
        self._spark = spark
        self._location = location
        self._data = f"{location}/_data"
        self._versions = f"{location}/_versions"
        self._files = HadoopFileSystem(spark, location)
        self._version = _Version(0, list(layout.key), layout.partitioning)
        self._last_used: dict[ManagedFolder, float] = {}

    def exists(self) -> bool:
        """Return whether the table has ever been written, even if it is empty."""
        return self._latest().number > 0 or self._is_plain()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(self._version)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits are not visible in the returned DataFrame."""
        return self._read(self._latest())

    def read_between(self, since: datetime | None, until: datetime | None) -> DataFrame:
        """Read windows starting in ``[since, until)``, pruning partitions before listing files."""
        version = self._latest()
        names = Partitioning(version.partitioning).overlapping(
            version.folders, since, until
        )
        return self._read(version.only(names)).filter(
            times.is_between("start_time", since, until)
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching ``keys_df``, which must hold distinct full or partial keys.

        Partitions are pruned before listing files, and rows are filtered before merging layers.
        """
        version = self._latest()
        by_partition = keys_df.groupBy(Partitioning(version.partitioning).column())
        key_counts = dict(by_partition.count().collect())
        num_keys = sum(key_counts.values())
        return self._read(
            version.only(key_counts), lambda rows: semi_join(rows, keys_df, num_keys)
        )

    def overwrite(self, rows: DataFrame, change: Change | None = None) -> None:
        """Overwrite the table, unless ``change`` was already applied."""
        version = self._writable()
        if not self._has_taken(change):
            self._commit(replace(version, folders=self._write(rows)), change)

    def replace_partitions(
        self, rows: DataFrame, emptied: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others in ``emptied``."""
        version = self._writable()
        retained = version.only(set(version.folders) - set(emptied))
        self._commit(replace(version, folders=retained.folders | self._write(rows)))

    def upsert(
        self,
        rows: DataFrame,
        change: Change | None = None,
        rule: MergeRule | None = None,
    ) -> None:
        """Insert new keys and update existing ones, unless ``change`` was already applied.

        ``rows`` must be unique by key. If given, ``rule`` first merges them with the existing rows.
        """
        version = self._writable()
        if self._has_taken(change):
            return
        with stage(self._spark, self._location) as staging_dir:
            partitions = self._write_partitions(rows, staging_dir, gather=False)
            if not partitions:
                return
            if rule is not None:
                staged_df = read_files(self._spark, staging_dir, self.layout.schema)
                key = self.layout.key
                existing_df = self._read(
                    version.only(partitions),
                    lambda df: df.join(staged_df, [*key], "semi"),
                )
                layer = self._write(rule(existing_df, staged_df, key))
            elif len(partitions) > _FILES_PER_TASK:
                layer = self._write(
                    read_files(self._spark, staging_dir, self.layout.schema)
                )
            else:
                layer = self._adopt(staging_dir, partitions)
        self._commit(self._stacked(version, layer, additive=False), change)

    def add(self, increments_df: DataFrame, change: Change) -> None:
        """Add one increment per key to the stored values, unless ``change`` was already applied."""
        version = self._writable()
        if not self._has_taken(change):
            self._commit(
                self._stacked(version, self._write(increments_df), additive=True),
                change,
            )

    def leftovers(self) -> list[str]:
        """List unreferenced directories and version files, safe to delete while no job runs."""
        version = self._latest()
        unused = set(self._files.names(self._data)) - version.writes()
        for write_dir in version.writes():
            partitions = self._files.split_values(f"{self._data}/{write_dir}", "part")
            unused |= {f"{write_dir}/part={name}" for name in partitions}
        unused = unused.difference(*version.folders.values())
        staging_dirs = self._files.names(f"{self._location}/_stage")
        version_files = (
            f"{self._versions}/{name}" for name in self._files.names(self._versions)
        )
        return [
            *(f"{self._data}/{name}" for name in sorted(unused)),
            *(f"{self._location}/_stage/{name}" for name in staging_dirs),
            *(
                file
                for file in version_files
                if file != self._version_file(version.number)
            ),
        ]

    def _read(
        self,
        version: _Version,
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if not version.number and self._is_plain():
            return row_filter(
                read_files(self._spark, self._location, self.layout.schema)
            )

        def scan(directories: Collection[str | None]) -> DataFrame:
            paths = (
                f"{self._data}/{directory}" for directory in directories if directory
            )
            return row_filter(
                self._spark.read.schema(self.layout.schema).parquet(*paths)
            )

        single_layer_df = scan(
            [dirs[0] for dirs in version.folders.values() if len(dirs) == 1]
        )
        layers = list(
            zip_longest(*(dirs for dirs in version.folders.values() if len(dirs) > 1))
        )
        if not layers:
            return single_layer_df
        if version.additive:
            merged_df = sum_by_key(
                scan(sum(layers, ())), self.layout.key, *self.layout.values
            )
        else:
            deltas = (
                scan(dirs).withColumn("layer", F.lit(i))
                for i, dirs in enumerate(layers[1:])
            )
            latest_df = get_latest_by_key(
                reduce(DataFrame.union, deltas), self.layout.key, "layer"
            )
            merged_df = upsert_by_key(scan(layers[0]), latest_df, self.layout.key)
        return single_layer_df.unionByName(merged_df)

    def _stacked(
        self, version: _Version, layer: PartitionFolders, additive: bool
    ) -> _Version:
        """Return ``version`` with ``layer`` appended, compacting partitions over ``MAX_LAYERS``."""
        if version.additive != additive:
            full_compaction = {
                name: 0 for name, dirs in version.folders.items() if len(dirs) > 1
            }
            version = replace(self._folded(version, full_compaction), additive=additive)
        updated = {
            name: version.folders.get(name, []) + dirs for name, dirs in layer.items()
        }
        to_compact = (
            name for name, layers in updated.items() if len(layers) > MAX_LAYERS
        )
        offsets = {name: self._first_to_fold(updated[name]) for name in to_compact}
        return self._folded(
            replace(version, folders=version.folders | updated), offsets
        )

    def _first_to_fold(self, layers: list[str]) -> int:
        """Return the index of the first layer to compact.

        This is the oldest layer no larger than all newer ones combined, or else the second to last.
        """
        sizes = [self._files.size(f"{self._data}/{layer}") for layer in layers]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        return next(candidates, len(layers) - 2)

    def _folded(self, version: _Version, offsets: dict[str, int]) -> _Version:
        """Compact each given partition's layers from its offset onward and return the version."""
        if not offsets:
            return version
        to_compact = {name: version.folders[name][i:] for name, i in offsets.items()}
        compacted = self._write(self._read(replace(version, folders=to_compact)))
        updated = {
            name: version.folders[name][:i] + compacted[name]
            for name, i in offsets.items()
        }
        return replace(version, folders=version.folders | updated)

    def _write(self, rows: DataFrame) -> PartitionFolders:
        folder = self._new_folder()
        partitions = self._write_partitions(rows, folder.location, gather=True)
        return {name: [f"{folder.name}/part={name}"] for name in partitions}

    def _adopt(self, staging_dir: str, names: list[str]) -> PartitionFolders:
        folder = self._new_folder()
        for name in names:
            self._files.move(
                f"{staging_dir}/part={name}", f"{folder.location}/part={name}"
            )
        return {name: [f"{folder.name}/part={name}"] for name in names}

    def _new_folder(self) -> ManagedFolder:
        folder = ManagedFolder(self._spark, self._data, "write")
        self._last_used[folder] = time.monotonic()
        return folder

    def _write_partitions(self, rows: DataFrame, path: str, gather: bool) -> list[str]:
        partitioning = Partitioning(self._version.partitioning)
        output_df = self.layout.conform(rows).withColumn("part", partitioning.column())
        if gather and partitioning.is_by_time:
            # Rebalance to avoid every task writing to every partition. Spark splits large salt
            # buckets further.
            salted_df = output_df.withColumn("salt", salt(self.layout.key, LEAST_SALTS))
            output_df = salted_df.hint("rebalance", "part", "salt").drop("salt")
        write_files(output_df, path, split_by="part")
        return self._files.split_values(path, "part")

    def _commit(self, pending: _Version, change: Change | None = None) -> None:
        changes = pending.changes | ({change.writer: change.number} if change else {})
        version = replace(pending, number=pending.number + 1, changes=changes)
        self._files.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        in_use, self._version = self._version.writes() | version.writes(), version
        logger.info("%s is now at version %d", self._location, version.number)
        self._remove_own_unused(in_use)

    def _has_taken(self, change: Change | None) -> bool:
        applied = (
            change is not None
            and self._version.changes.get(change.writer, -1) >= change.number
        )
        if applied:
            logger.info("%s has already taken %s", self._location, change)
        return applied

    def _remove_own_unused(self, in_use: set[str]) -> None:
        now = time.monotonic()
        for folder, last_used in list(self._last_used.items()):
            if folder.name in in_use:
                self._last_used[folder] = now
            elif now - last_used >= RETENTION_SECONDS:
                folder.remove()
                del self._last_used[folder]

    def _latest(self) -> _Version:
        # List version files only once; numbers are consecutive, so newer ones can be probed.
        number = self._version.number
        if not number:
            number = int(
                (self._files.last_name(self._versions, "*.json") or "0").split(".")[0]
            )
        while self._files.exists(self._version_file(number + 1)):
            number += 1
        if number != self._version.number:
            version_json = self._files.read_text(self._version_file(number))
            self._version = _Version(**json.loads(version_json))
        if self._version.key != list(self.layout.key):
            raise ValueError(
                f"{self._location} is another kind of table, by {self._version.key}"
            )
        return self._version

    def _version_file(self, number: int) -> str:
        return f"{self._versions}/{number:010d}.json"

    def _is_plain(self) -> bool:
        if self._latest().number:
            return False
        return any(
            not name.startswith(("_", "."))
            for name in self._files.names(self._location)
        )

    def _writable(self) -> _Version:
        if self._is_plain():
            raise ValueError(
                f"{self._location} holds other files; load them into a new table"
            )
        return self._version
