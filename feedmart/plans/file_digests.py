"""Track landed and loaded files, identifying each by an order-sensitive digest of its lines.

A file's digest is computed once, on landing. Digests are committed with the feed's directories and stay valid while
that set of directories is unchanged. This lets a backfill detect changed files without reading them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, Row

from feedmart.domain.feed import compute_file_digests, filter_by_file_date
from feedmart.functions.literals import literal
from feedmart.operators.frames import aggregate, union_by_name
from feedmart.sources.batch import Batch
from feedmart.sources.tables import Tables

BOOKMARK = "landed_files"


@dataclass(frozen=True)
class LoadedFiles:
    """The rows of ``loaded_file``: one per file loaded by each flow run."""

    entries: list[Row]

    @classmethod
    def read(
        cls, tables: Tables, since: date | None = None, through: date | None = None
    ) -> LoadedFiles:
        """Read this feed's entries. There are only a few per day, so they are safe to collect to the driver."""
        entries_df = tables.read(
            "loaded_file", f"source_system = {literal(tables.settings.feed_system)}"
        )
        return cls(
            sorted(
                filter_by_file_date(entries_df, since, through).collect(),
                key=lambda entry: entry.batch_id,
            )
        )

    def of_flows(self, flow_codes: Collection[str]) -> LoadedFiles:
        """Return the entries for the given flows."""
        return LoadedFiles(
            [entry for entry in self.entries if entry.flow in flow_codes]
        )

    def outdated(self, digests: Mapping[date, int]) -> LoadedFiles:
        """Return the entries whose file digest has changed. Each flow's entries are checked independently."""
        return LoadedFiles(
            [
                e
                for e in self.entries
                if digests.get(e.file_date, e.checksum) != e.checksum
            ]
        )

    def days(self) -> list[date]:
        """Return the distinct file dates in ascending order."""
        return sorted({entry.file_date for entry in self.entries})

    def batch_ids(self) -> dict[date, dict[str, int]]:
        """Return the latest batch id for each file date and flow."""
        ids_by_date = defaultdict(dict)
        for entry in self.entries:
            ids_by_date[entry.file_date][entry.flow] = entry.batch_id
        return ids_by_date


def record_loaded_files(
    batch: Batch, flow_code: str, digests: Mapping[date, int]
) -> None:
    """Record the files a flow loaded in ``loaded_file``, compacting the table to one small file per month."""
    if digests:
        values_sql = ", ".join(
            f"({literal(flow_code)}, {literal(day)}, {digest}L)"
            for day, digest in digests.items()
        )
        new_df = batch.tables.spark.sql(
            f"VALUES {values_sql} AS files (flow, file_date, checksum)"
        )
        months = {day.replace(day=1).isoformat() for day in digests}
        entries_df = union_by_name(
            [
                batch.tables.read("loaded_file", partitions=months),
                batch.stamp("loaded_file", new_df),
            ]
        )
        for month in months:
            batch.drop_partition("loaded_file", month)
        batch.append("loaded_file", entries_df.coalesce(1))


def is_landed_feed(records: DataFrame | None, tables: Tables) -> bool:
    """Return whether ``records`` is the entire current landed feed. None defaults to the landed feed."""
    if records is None:
        return True
    return "feed" in tables.segments and any(
        records.sameSemantics(read("feed")) for read in (tables.scan, tables.read)
    )


def hash_feed_listing(records: DataFrame, tables: Tables) -> int | None:
    """Hash the landed files' paths, sizes and modification times without reading them. Return None for other inputs."""
    if not (is_landed_feed(records, tables) and (input_files := records.inputFiles())):
        return None
    files_df = tables.spark.read.load(
        sorted(tables.paths("feed")), format="binaryFile", recursiveFileLookup=True
    )
    # The DataFrame may have been created before a file was added, so include its input files in the hash.
    input_hash = literal(sha256("\n".join(sorted(input_files)).encode()).hexdigest())
    return (
        aggregate(
            files_df,
            [],
            listing=f"bit_xor(xxhash64({input_hash}, path, length, modificationTime))",
        )
        .first()
        .listing
    )


def read_recorded_digests(
    tables: Tables, bookmark: Mapping | None
) -> dict[date, int] | None:
    """Return the digests in a bookmark, or None if the feed's directories have changed since they were recorded."""
    if not bookmark or bookmark["folders"] != _hash_feed_paths(tables):
        return None if tables.paths("feed") else {}
    return {
        date.fromisoformat(day): digest for day, digest in bookmark["digests"].items()
    }


def record_digests(batch: Batch, digests: Mapping[date, int]) -> None:
    """Save the digests of all feed files visible to the batch in the bookmark."""
    serialized_digests = {day.isoformat(): digest for day, digest in digests.items()}
    batch.progress[BOOKMARK] = {
        "folders": _hash_feed_paths(batch.tables),
        "digests": serialized_digests,
    }


def get_landed_digests(batch: Batch) -> dict[date, int]:
    """Return the feed's file digests. If the feed bypassed landing, scan it once to compute and record them."""
    digests = read_recorded_digests(batch.tables, batch.progress.get(BOOKMARK))
    if digests is None:
        record_digests(
            batch,
            digests := compute_file_digests(batch.tables.scan("feed"), batch.settings),
        )
    return digests


def _hash_feed_paths(tables: Tables) -> str:
    return sha256("\n".join(sorted(tables.paths("feed"))).encode()).hexdigest()
