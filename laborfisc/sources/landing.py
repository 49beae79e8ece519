"""Incremental ingestion of a source by partition, such as by year or cube."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborfisc.errors import IncompleteLoadError, MissingInputError
from laborfisc.sources.formats import Format
from laborfisc.sources.lake import VersionedFolder

log = logging.getLogger(__name__)

Part = int | str
Extract = Callable[[Sequence[Part]], DataFrame]

_PART_COLUMN = "part"


class LoadStatus(StrEnum):
    """The outcome of loading one partition."""

    LOADED = "loaded"
    SKIPPED = "skipped"
    EMPTY = "empty"
    FAILED = "failed"


class PartitionedDataset(VersionedFolder):
    """An incrementally loaded bronze dataset. Each load writes one folder per partition.

    Reads cover all committed loads, not only the latest. Uncommitted loads are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: Format,
        schema: StructType,
        by: str,
    ):
        super().__init__(spark, path, file_format)
        self.schema = schema
        self.by = by

    def land(
        self, partitions: Iterable[Part], extract: Extract, refresh: Iterable[Part] = ()
    ) -> dict[Part, LoadStatus]:
        """Load the requested partitions that are missing or in `refresh`, using `extract`.

        All of them are written in one pass over the source. If that fails, they are retried
        individually, so that one bad partition does not block the others.
        """
        loaded = self.part_folders().keys() - map(str, refresh)
        statuses = dict.fromkeys(partitions, LoadStatus.SKIPPED)
        pending = [part for part in statuses if str(part) not in loaded]
        if pending:
            statuses.update(self._load(pending, extract))
        for part, status in statuses.items():
            log.info("%s: %s %s", self.path, part, status)
        return statuses

    def part_folders(self) -> dict[str, str]:
        """Map each loaded partition to its folder, omitting those whose latest load was empty."""
        folders = {
            part: f"{load}/{_PART_COLUMN}={part}"
            for part, load in self._loads().items()
        }
        return {
            part: folder
            for part, folder in folders.items()
            if self._files.exists(folder)
        }

    def read(self, partitions: Iterable[Part], required: bool = True) -> DataFrame:
        """Read the given partitions. If `required`, each must have been loaded, even if empty."""
        requested = set(map(str, partitions))
        loaded = self.part_folders()
        missing = requested - self._loads().keys()
        if missing:
            if required:
                raise MissingInputError(
                    f"{self.path} lacks {sorted(missing)}; collect them first"
                )
            log.warning("%s lacks %s; going on without", self.path, sorted(missing))
        folders = [path for part, path in loaded.items() if part in requested]
        return self.file_format.read(self.spark, folders, self.schema)

    def write_parts(self, df: DataFrame, folder: str) -> None:
        """Write `df` to a load's folder, with one subfolder per partition."""
        output_df = df.select(*self.schema.names, F.col(self.by).alias(_PART_COLUMN))
        self.file_format.write(output_df, folder, [_PART_COLUMN])

    def _load(self, parts: Sequence[Part], extract: Extract) -> dict[Part, LoadStatus]:
        try:
            with self.new_version(asked_for=parts) as folder:
                self.write_parts(extract(parts), folder)
        except (Py4JJavaError, PySparkException) as error:
            if len(parts) == 1:
                log.error("%s: %s failed: %s", self.path, parts[0], error)
                return {parts[0]: LoadStatus.FAILED}
            return {part: self._load([part], extract)[part] for part in parts}
        written = {
            name.removeprefix(f"{_PART_COLUMN}=")
            for name in self._files.names_in(folder)
        }
        return {
            part: LoadStatus.LOADED if str(part) in written else LoadStatus.EMPTY
            for part in parts
        }

    def _in_use(self) -> set[str]:
        return set(self._loads().values())

    def _loads(self) -> dict[str, str]:
        """Map each partition to the latest committed load that requested it."""
        oldest_first = reversed(list(self.versions()))
        return {
            str(part): load
            for load in oldest_first
            for part in self.notes(load)["asked_for"]
        }


class AppendOnlyDataset(VersionedFolder):
    """An append-only bronze dataset, read as the union of all committed loads."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: Format, schema: StructType
    ):
        super().__init__(spark, path, file_format)
        self.schema = schema

    def add(self, df: DataFrame, by: str) -> None:
        """Append `df` atomically, partitioned by the column `by`."""
        load_df = df.select(*self.schema.names, F.col(by).alias(_PART_COLUMN))
        with self.new_version() as folder:
            self.file_format.write(
                load_df.hint("rebalance", _PART_COLUMN), folder, [_PART_COLUMN]
            )

    def read(self) -> DataFrame:
        """Read the rows of all committed loads."""
        loads = list(self.versions())
        return self.file_format.read(
            self.spark, loads, self.schema, recursiveFileLookup=True
        )

    def _in_use(self) -> set[str]:
        return set(self.versions())


def require_complete(source: str, statuses: Mapping[Part, LoadStatus]) -> None:
    """Raise if any partition failed to load, so that nothing is computed from incomplete data."""
    failed = [
        str(part) for part, status in statuses.items() if status is LoadStatus.FAILED
    ]
    if failed:
        raise IncompleteLoadError(
            f"{source}: {', '.join(failed)} failed; the rest has landed"
        )
