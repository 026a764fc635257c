"""Copying files from place to place inside tasks: decompressed, in chunks, with retries and checksums.

A copy gets a temporary name first and its own name once it is complete, so no reader ever sees
part of a file.  Paths may be local or of any store that ``pyarrow.fs`` knows (``s3://``, ``gs://``, ``hdfs://``).
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 20
COPY_SCHEMA = "file string, arrived_at timestamp_ntz, written boolean, bytes bigint, md5 string, attempts int, error string"

Opener = Callable[[str], BinaryIO]


def open_archive(path: str) -> BinaryIO:
    """The content of a file, decompressed if its name ends in ``.gz``."""
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_stream(inner, compression="gzip" if path.endswith(".gz") else None)


def copy_once(source: str, target: str, stored_md5: str | None, opener: Opener) -> tuple[bool, int, str]:
    """Copy ``source`` to ``target`` unless the target already holds the same bytes: (written, size, MD5)."""
    store, inner = fs.FileSystem.from_uri(target)
    store.create_dir(inner.rpartition("/")[0])
    draft = f"{inner}.{uuid.uuid4().hex}.part"
    digest, size = hashlib.md5(), 0
    try:
        with opener(source) as content, store.open_output_stream(draft, compression=None) as out:
            while chunk := content.read(CHUNK):
                digest.update(chunk)
                size += len(chunk)
                out.write(chunk)
        written = digest.hexdigest() != stored_md5
        if written:
            store.move(draft, inner)
    finally:
        if store.get_file_info(draft).type == fs.FileType.File:
            store.delete_file(draft)
    return written, size, digest.hexdigest()


def copy_deliveries(
    deliveries: DataFrame, target: str, opener: Opener = open_archive, attempts: int = 3, backoff_s: float = 1.0
) -> DataFrame:
    """Store each delivery of ``file`` (its name below ``target``) from ``source``, those of one file in ``arrived_at`` order.

    ``stored_md5`` tells what the target holds already (null: nothing); equal content is not written again.  One row
    per delivery: a failed one has an ``error`` after all ``attempts`` and leaves the file as it was.
    """

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                stored, rows = row.stored_md5, []
                for delivery in row.deliveries:
                    written, size, md5, error = False, None, None, None
                    for attempt in range(1, attempts + 1):
                        try:
                            written, size, md5 = copy_once(delivery["source"], f"{target}/{row.file}", stored, opener)
                            stored, error = md5, None
                            break
                        except Exception as exc:  # any failure of a store is retried, then reported
                            error = f"{type(exc).__name__}: {exc}"
                            if attempt < attempts:
                                time.sleep(backoff_s * 2 ** (attempt - 1))
                    rows.append((row.file, delivery["arrived_at"], written, size, md5, attempt, error))
                frame = pd.DataFrame(rows, columns=["file", "arrived_at", "written", "bytes", "md5", "attempts", "error"])
                yield frame.astype({"bytes": "Int64"})

    files = deliveries.groupBy("file").agg(
        F.max("stored_md5").alias("stored_md5"), F.sort_array(F.collect_list(F.struct("arrived_at", "source"))).alias("deliveries")
    )
    return files.mapInPandas(copy, COPY_SCHEMA)
