"""A versioned Parquet table with a single streaming writer and concurrent readers."""

import time
from collections import deque
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.storage import TempPath, CommitLog, HadoopPath

GRACE_SETTING = "spark.tickloom.readerGraceSeconds"
DEFAULT_GRACE_SECONDS = 600

# Number of layers in one tier that are compacted into a single layer of the next tier.
FOLD_LAYERS = 8

ReduceFunction = Callable[[DataFrame], DataFrame]
# Maps partition -> layer folder -> compaction tier.
LayerManifest = dict[str, dict[str, int]]

_PART = "part"
_WHOLE = 0


class VersionedTable:
    """A merge-on-read table with one version per batch.

    Plain Parquet has no upsert, and overwriting files in place would break readers and lose rows in
    a crash. Instead, each batch writes its rows to a new folder, a *layer*, and then commits a
    manifest listing all layers. Readers only see complete versions, and a batch replayed after a
    restart is detected by its batch ID.

    ``combine`` reduces rows in the table's schema, for example to the latest row per key. It must
    give the same result whether or not some rows were already combined. It is applied across layers
    on read and during size-tiered compaction, which writes each row about log(n) times over n
    batches. ``prune`` drops rows that exist only to mask older ones, such as tombstones; it is
    applied when all layers of a partition are combined.

    ``part`` is an integer partition expression, usually an hour or a day, and must be equal for
    rows that combine. Superseded files written by this instance are deleted after a grace period.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        combine: ReduceFunction = lambda rows: rows,
        part: Column | None = None,
        prune: ReduceFunction | None = None,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.part = part
        self._combine = combine
        self._prune = prune
        self._folder = HadoopPath(spark, folder)
        self._commits = CommitLog(self._folder / "_commits")
        self._written: dict[str, TempPath] = {}
        self._replaced: deque[tuple[float, list[str]]] = deque()

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return self._commits.newest()

    def has(self, version: int) -> bool:
        """Return whether ``version`` is already committed. Raise if the table is ahead of it."""
        latest_version = self.version()
        if latest_version is not None and latest_version > version:
            raise ValueError(
                f"{self._folder.path} is past batch {version}; wrong checkpoint?"
            )
        return latest_version == version

    def notes(self) -> dict:
        """Return the metadata stored with the latest commit."""
        return self._commit()["notes"]

    def parts(self) -> list[int]:
        """Return the sorted values of the partitions that contain data."""
        return sorted(map(int, self._commit()["parts"]))

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``."""
        return [row[0] for row in rows.select(self.part).distinct().collect()]

    def read(
        self, parts: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions of the latest version, or the latest below ``before``."""
        manifest = self._commit(before)["parts"]
        return self._current(
            {
                p: layers
                for p, layers in manifest.items()
                if parts is None or int(p) in parts
            }
        )

    def read_with_notes(self) -> tuple[DataFrame, dict]:
        """Return the latest rows and metadata, both read from the same commit."""
        commit = self._commit()
        return self._current(commit["parts"]), commit["notes"]

    def merge(
        self, changes: DataFrame, version: int, notes: dict | None = None
    ) -> None:
        """Commit ``changes`` as a new layer. Existing rows are only rewritten by compaction."""
        if self.has(version):
            return
        old_manifest = self._commit()["parts"]
        new_folders = self._write(
            self._combine(changes.select(self.schema.names)), version
        )
        manifest = old_manifest | {
            part: old_manifest.get(part, {}) | {name: 0}
            for part, name in new_folders.items()
        }
        self._publish(
            version, self._folded(manifest, version), notes, superseded=manifest
        )

    def replace(self, rows: DataFrame, version: int, notes: dict | None = None) -> None:
        """Overwrite the table with ``rows``, which must already be combined."""
        if self.has(version):
            return
        manifest = {
            part: {name: 1} for part, name in self._write(rows, version).items()
        }
        self._publish(version, manifest, notes, superseded=self._commit()["parts"])

    def freeze(self, folder: str) -> DataFrame:
        """Snapshot the latest version to a new folder, isolating it from later batches."""
        self.read().write.parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def _commit(self, before: int | None = None) -> dict:
        return self._commits.read(before) or {"parts": {}, "notes": {}}

    def _publish(
        self,
        version: int,
        manifest: LayerManifest,
        notes: dict | None,
        superseded: LayerManifest,
    ) -> None:
        previous_version = self.version()
        commit_path = self._commits.write(
            version, {"parts": manifest, "notes": notes or {}}
        )
        self._written[f"_commits/{version}"] = commit_path
        self._remove_overdue()
        obsolete_paths = [
            *(_get_layer_folders(superseded) - _get_layer_folders(manifest)),
            f"_commits/{previous_version}",
        ]
        self._replaced.append((time.monotonic(), obsolete_paths))

    def _current(self, manifest: LayerManifest) -> DataFrame:
        """Read and merge the manifest's layers. Single-layer partitions skip ``combine``."""
        folders_to_merge = _get_layer_folders(
            {part: layers for part, layers in manifest.items() if len(layers) > 1}
        )
        df = self._rows(sorted(_get_layer_folders(manifest) - folders_to_merge))
        if folders_to_merge:
            df = df.unionByName(self._combined(folders_to_merge))
        return self._prune(df).select(self.schema.names) if self._prune else df

    def _combined(self, folders: Iterable[str]) -> DataFrame:
        return self._combine(self._rows(sorted(folders))).select(self.schema.names)

    def _folded(self, manifest: LayerManifest, version: int) -> LayerManifest:
        """Compact each partition's full tiers into one layer and return the updated manifest."""
        target_tiers = {
            part: tier
            for part, layers in manifest.items()
            if (tier := _find_lowest_available_tier(layers))
        }
        if not target_tiers:
            return manifest
        to_compact = {
            part: {n: t for n, t in manifest[part].items() if t < target_tiers[part]}
            for part in target_tiers
        }
        df = self._combined(_get_layer_folders(to_compact))
        if self._prune and all(
            to_compact[part] == manifest[part] for part in to_compact
        ):
            # Reset to a low tier so that the next prune happens after a fixed number of batches.
            df, target_tiers = self._prune(df), dict.fromkeys(target_tiers, 1)
        new_manifest = {
            p: {n: t for n, t in layers.items() if n not in to_compact.get(p, ())}
            for p, layers in manifest.items()
        }
        for part, name in self._write(df, version).items():
            new_manifest[part][name] = target_tiers[part]
        return {part: layers for part, layers in new_manifest.items() if layers}

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._folder.path}/{name}" for name in folders]
        if not paths:
            return self.spark.read.schema(self.schema).parquet().limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, version: int) -> dict[str, str]:
        """Write a new layer and return the relative path of each of its partitions."""
        layer_dir = self._folder.draft(f"v{version}")
        name = layer_dir.path.rsplit("/", 1)[1]
        self._written[name] = layer_dir
        rows = rows.select(self.schema.names)
        if self.part is None:
            rows.write.parquet(layer_dir.path)
            return {str(_WHOLE): name}
        rebalanced_df = rows.withColumn(_PART, self.part).hint("rebalance", _PART)
        rebalanced_df.write.partitionBy(_PART).parquet(layer_dir.path)
        partition_dirs = [
            child for child in layer_dir.names() if child.startswith(f"{_PART}=")
        ]
        self._written |= {
            f"{name}/{child}": layer_dir / child for child in partition_dirs
        }
        return {
            child.removeprefix(f"{_PART}="): f"{name}/{child}"
            for child in partition_dirs
        }

    def _remove_overdue(self) -> None:
        grace_seconds = float(
            self.spark.conf.get(GRACE_SETTING, str(DEFAULT_GRACE_SECONDS))
        )
        while (
            self._replaced and self._replaced[0][0] <= time.monotonic() - grace_seconds
        ):
            for name in self._written.keys() & self._replaced.popleft()[1]:
                self._written.pop(name).remove()
        if self.part is not None:
            in_use = {name.split("/")[0] for name in self._written if "/" in name}
            for name in [
                name for name in self._written if "/" not in name and name not in in_use
            ]:
                self._written.pop(name).remove()


def _get_layer_folders(manifest: LayerManifest) -> set[str]:
    return {name for layers in manifest.values() for name in layers}


def _find_lowest_available_tier(layers: dict[str, int]) -> int:
    """Return the lowest tier that is not full, counting the layer compacted up from below."""
    tiers, tier = list(layers.values()), 0
    while tiers.count(tier) + (tier > 0) >= FOLD_LAYERS:
        tier += 1
    return tier
