"""Versioned storage for the data lake layers.

Each write goes to a new numbered folder and is committed by adding a manifest. Readers ignore
folders without a manifest, so a failed job leaves the last committed version in place, and a
table can be overwritten with data derived from itself. This module never deletes anything.

    gold/wage_gap_by_sector/v000001-5f3a9c1e/   superseded
    gold/wage_gap_by_sector/v000002-b07d22c4/   current: the latest with a _manifest.json
    gold/wage_gap_by_sector/v000003-9e41d6aa/   uncommitted

A write may also overwrite only some partitions. Its manifest then references the other partitions
in earlier versions, so its cost depends neither on them nor on the number of earlier writes.
"""

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from laborfisc.errors import JobError, MissingInputError
from laborfisc.session import run_concurrently
from laborfisc.sources.files import Files
from laborfisc.sources.formats import PARQUET, REPORT_CSV, Format
from laborfisc.sources.scratch import scratch_dir

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
_REJECTED = "rejected"
_VERSION_NAME = re.compile(r"v(\d+)-[0-9a-f]+")


class VersionedFolder:
    """A folder of numbered versions, each visible to readers only once committed.

    A `sole_writer`, such as a stream, caches its last version instead of listing the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: Format = PARQUET,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._files = Files(spark, path)
        self._sole_writer = sole_writer
        self._last_written: tuple[int, str] | None = None

    def versions(self) -> Iterator[str]:
        """Yield the paths of the committed versions, newest first."""
        for _, name in sorted(self._numbered_names(), reverse=True):
            if self._files.exists(f"{self.path}/{name}/{MANIFEST}"):
                yield f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self.versions())

    def current(self) -> str:
        """Return the path of the latest committed version."""
        for folder in self.versions():
            return folder
        raise MissingInputError(
            f"Nothing is stored at {self.path}; run the job that writes it"
        )

    def superseded(self) -> list[str]:
        """Return the older, unreferenced version folders that a retention job can delete.

        Uncommitted folders newer than the current version may be in progress and are excluded.
        """
        in_use = self._in_use()
        folders = [f"{self.path}/{name}" for _, name in sorted(self._numbered_names())]
        older = folders[: folders.index(self.current())]
        return [folder for folder in older if folder not in in_use]

    def notes(self, folder: str | None = None) -> dict[str, Any]:
        """Return the manifest metadata of a version, by default the current one."""
        return json.loads(
            self._files.read_text(f"{folder or self.current()}/{MANIFEST}")
        )

    @contextmanager
    def new_version(self, **metadata: Any) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without an error."""
        version = max((version for version, _ in self._numbered_names()), default=0) + 1
        name = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/{name}"
        yield folder
        self._files.create_text(f"{folder}/{MANIFEST}", json.dumps(metadata))
        self._last_written = (version, name)
        log.info("Stored %s", folder)

    def _in_use(self) -> set[str]:
        retained = self.notes().get("kept", [])
        return {
            self.current(),
            *(f"{self.path}/{path.partition('/')[0]}" for path in retained),
        }

    def _numbered_names(self) -> list[tuple[int, str]]:
        if self._sole_writer and self._last_written:
            return [self._last_written]
        matches = map(_VERSION_NAME.fullmatch, self._files.names_in(self.path))
        return [(int(match[1]), match[0]) for match in matches if match]

    def _partitions_except(
        self, by: str, replaced: Iterable[int], subpath: str = ""
    ) -> list[str]:
        """Return the current partition paths not being replaced, relative to this folder."""
        if not self.exists():
            return []
        folder = self.current()
        base = f"{folder.rpartition('/')[2]}{subpath}"
        dirs = [
            name
            for name in self._files.names_in(f"{self.path}/{base}")
            if name[0] not in "._"
        ]
        if not all(name.startswith(f"{by}=") for name in dirs):
            raise JobError(
                f"{folder}{subpath} is not partitioned by {by}; rebuild it as a whole"
            )
        replaced_suffixes = tuple(f"/{by}={value}" for value in replaced)
        partitions = [
            *self.notes(folder).get("kept", []),
            *(f"{base}/{name}" for name in dirs),
        ]
        return [path for path in partitions if not path.endswith(replaced_suffixes)]

    def _read(
        self, base_path: str, schema_json: dict, retained: Iterable[str] = ()
    ) -> DataFrame:
        """Read `base_path` and union it with the partitions retained from earlier versions."""
        paths_by_root = defaultdict(list, {base_path: [base_path]})
        for path in retained:
            paths_by_root[f"{self.path}/{path.rpartition('/')[0]}"].append(
                f"{self.path}/{path}"
            )
        if missing := [root for root in paths_by_root if not self._files.exists(root)]:
            raise MissingInputError(f"{missing[0]} is gone; run the job that writes it")
        schema = StructType.fromJson(schema_json)
        dfs = [
            self.file_format.read(self.spark, paths, schema, basePath=root)
            for root, paths in paths_by_root.items()
        ]
        return reduce(DataFrame.union, dfs)


class Table(VersionedFolder):
    """A single versioned table."""

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **metadata: Any
    ) -> DataFrame:
        """Write `df` as a new version of the table and return it as read back from storage."""
        with self.new_version(schema=df.schema.jsonValue(), **metadata) as folder:
            self.file_format.write(df, folder, partition_by)
        return self.read(folder)

    def replace_partitions(
        self, df: DataFrame, by: str, values: Iterable[int], **metadata: Any
    ) -> DataFrame:
        """Overwrite only the given partitions. `df` must not contain rows of other partitions."""
        return self.replace(
            df, [by], kept=self._partitions_except(by, values), **metadata
        )

    def replace_with_rejects(
        self,
        df: DataFrame,
        is_rejected: Column,
        reject_only_columns: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write the valid rows and quarantine the rejected ones, in one pass and one commit."""
        flagged_df = df.withColumn(_REJECTED, is_rejected.cast("int"))
        return self.replace(
            flagged_df, [_REJECTED, *partition_by], rejects=reject_only_columns
        )

    def read(self, folder: str | None = None) -> DataFrame:
        """Read a version, by default the current one, using the schema in its manifest."""
        folder = folder or self.current()
        manifest = self.notes(folder)
        df = self._read(folder, manifest["schema"], manifest.get("kept", []))
        if "rejects" in manifest:
            return df.filter(f"{_REJECTED} = 0").drop(_REJECTED, *manifest["rejects"])
        return df

    def rejects(self) -> DataFrame:
        """Return the rows that `replace_with_rejects` quarantined in the current version."""
        folder = self.current()
        manifest = self.notes(folder)
        if "rejects" not in manifest:
            raise MissingInputError(f"{folder} was written without a quarantine")
        return (
            self._read(folder, manifest["schema"])
            .filter(f"{_REJECTED} = 1")
            .drop(_REJECTED)
        )


class Bundle(VersionedFolder):
    """Related tables that are committed atomically, such as a fact table and its dimensions."""

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
        **metadata: Any,
    ) -> dict[str, DataFrame]:
        """Write the tables as a new version and return them as read back from storage."""
        return self.read(self.write(tables, partition_by, **metadata))

    def write(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
        **metadata: Any,
    ) -> str:
        """Write the tables as a new version and return its path."""
        partitions = partition_by or {}
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        with self.new_version(schemas=schemas, **metadata) as folder:
            writes = [
                partial(
                    self.file_format.write,
                    df,
                    f"{folder}/{name}",
                    partitions.get(name, ()),
                )
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, writes)
        return folder

    def replace_partitions(
        self,
        tables: Mapping[str, DataFrame],
        name: str,
        by: str,
        values: Iterable[int],
        **metadata: Any,
    ) -> None:
        """Overwrite the given partitions of the table `name`, and the other tables in full."""
        retained = self._partitions_except(by, values, f"/{name}")
        self.write(tables, {name: [by]}, kept=retained, **metadata)

    def read(self, folder: str | None = None) -> dict[str, DataFrame]:
        """Read all tables of a version, by default the current one, keyed by name."""
        folder = folder or self.current()
        return {
            name: self.table(name, folder) for name in self.notes(folder)["schemas"]
        }

    def table(self, name: str, folder: str | None = None) -> DataFrame:
        """Read one table of a version without listing the files of the others."""
        folder = folder or self.current()
        manifest = self.notes(folder)
        retained = [path for path in manifest.get("kept", []) if f"/{name}/" in path]
        return self._read(f"{folder}/{name}", manifest["schemas"][name], retained)


class Lake:
    """The root of the data lake. Defaults to a new folder in shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_dir(spark, "lake")

    def table(self, name: str, file_format: Format = PARQUET) -> Table:
        """Return the table at a path relative to the root."""
        return Table(self.spark, f"{self.root}/{name}", file_format)

    def bundle(self, name: str, file_format: Format = PARQUET) -> Bundle:
        """Return the bundle at a path relative to the root."""
        return Bundle(self.spark, f"{self.root}/{name}", file_format)

    def silver(self, name: str) -> Table:
        """Return a silver table of normalized records, stored as Parquet."""
        return self.table(f"silver/{name}")

    def gold(self, name: str) -> Table:
        """Return a gold table of indicators, stored as UTF-8 CSV with a header."""
        return self.table(f"gold/{name}", REPORT_CSV)
