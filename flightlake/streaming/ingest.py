"""Streaming ingestion of flight CSV files from a landing folder into bronze."""

import re
from collections.abc import Collection
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from flightlake import tables
from flightlake.concurrency import run_concurrently
from flightlake.operators.csv_records import FLIGHTS_CSV
from flightlake.plans.bronze import (
    append_once,
    ledger_entries,
    not_yet_loaded,
    sort_records,
    stored_from,
)
from flightlake.plans.incremental import update_layers
from flightlake.scratch import temporary_scratch
from flightlake.sources.deliveries import read_flight_lines
from flightlake.sources.lake import Lake
from flightlake.sources.lines import fixed_file_splits
from flightlake.streaming.runs import (
    start_foreach_batch,
    create_file_stream_reader,
    create_checkpointed_writer,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Spark's file source skips files and folders whose names start with "_" or ".".
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[_.]")


def _ingest(lake: Lake, landing_folder: str, announced: Collection[str]) -> None:
    """Ingest files with a part that is in ``announced`` or hidden from the file source, unless already loaded."""
    source = read_flight_lines(lake.spark, landing_folder)
    eligible_parts = [
        part
        for part in source.pieces
        if part.uri in announced
        or part.is_hidden
        or _HIDDEN_PATH_PATTERN.search(part.file_name)
    ]
    if (
        not eligible_parts
        or not (
            new_files := not_yet_loaded(
                lake, source.named(*(part.file_name for part in eligible_parts))
            )
        ).pieces
    ):
        return
    with fixed_file_splits(lake.spark), temporary_scratch(lake.spark) as staging_folder:
        valid_df, invalid_df, audit = sort_records(
            new_files, FLIGHTS_CSV, staging_folder
        )
        run_concurrently(
            lake.spark,
            partial(append_once, lake, tables.FLIGHTS, valid_df, audit.files),
            partial(append_once, lake, tables.QUARANTINE, invalid_df, audit.files),
        )
        if lake.exists(tables.MONTH_SUMS) or lake.exists(tables.ENRICHED_FLIGHTS):
            update_layers(lake, stored_from(lake, tables.FLIGHTS, audit.files))
        lake.append(tables.LOADED_FILES, ledger_entries(audit, "good_records > 0"))


def ingest_flight_files(
    lake: Lake,
    landing_folder: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new file's valid records to bronze flights and its invalid records to quarantine.

    Silver and gold are also updated if they have been published. A file, or a folder of part files, must appear
    atomically, for example by renaming it from a ``.tmp`` name. A batch replayed after a failure appends only
    the missing lines, so every record is stored exactly once. Files whose names start with ``_`` or ``.`` do not
    trigger a batch; they are picked up at startup or with the next batch.
    """
    _ingest(lake, landing_folder, announced=())
    reader = create_file_stream_reader(lake.spark, files_per_batch)
    paths_df = reader.load(
        str(landing_folder), "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    ).select("path")
    writer = create_checkpointed_writer(paths_df, lake, "ingest_flight_files", every)
    return start_foreach_batch(
        writer,
        lambda batch_df: _ingest(
            lake, landing_folder, {row.path for row in batch_df.collect()}
        ),
    )
