"""Read and write files by name on the executors.

Spark's writers generate their own file names, and its readers need the full listing on the driver.
The task functions are closures, so executors do not need this package installed.
"""

import posixpath
from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gustline.session import session_settings
from gustline.sources import storage

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Small-file I/O on remote storage is latency-bound, so each task makes concurrent requests.
_REMOTE_REQUESTS_PER_TASK = 16

# Limit memory use: a task holds a few copies of its batch, by default thousands of whole files.
_BATCH_BYTES = 2 << 20
_WRITE_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that Arrow file systems accept."""
    scheme, _, rest = storage.qualify_path(spark, path).partition(":")
    authority = "" if rest.startswith("//") else "//"
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority}{quote(rest, safe='/:@')}"


def _requests_per_task(root_uri: str) -> int:
    return 1 if root_uri.startswith("file:") else _REMOTE_REQUESTS_PER_TASK


def write_named_files(files: DataFrame, root: str) -> int:
    """Write each row's ``content`` to ``root/name``, overwriting any existing file.

    Names must be unique, relative and free of ``..``. Each file is written atomically, and task
    retries are idempotent. Returns the number of files written.
    """
    root_uri = arrow_uri(files.sparkSession, root)
    concurrency = _requests_per_task(root_uri)

    def write_file(
        file_system: FileSystem, target: str, content: pa.BinaryScalar
    ) -> None:
        # Object store writes are atomic; other file systems need a temporary file and a rename.
        needs_rename = file_system.type_name in ("local", "hdfs")
        write_path = (
            f"{posixpath.dirname(target)}/.{uuid4().hex}.part"
            if needs_rename
            else target
        )
        with file_system.open_output_stream(write_path, compression=None) as stream:
            stream.write(content.as_buffer())
        if needs_rename:
            file_system.move(write_path, target)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = FileSystem.from_uri(root_uri)
        with ThreadPoolExecutor(concurrency) as pool:
            for batch in batches:
                targets = [f"{base}/{name}" for name in batch["name"].to_pylist()]
                for folder in {posixpath.dirname(target) for target in targets}:
                    file_system.create_dir(folder)
                results = list(
                    pool.map(
                        partial(write_file, file_system), targets, batch["content"]
                    )
                )
                yield pa.record_batch({"written": pa.array([len(results)], pa.int64())})

    counts = files.select("name", col("content").cast("binary")).mapInArrow(
        write_batches, "written long"
    )
    with session_settings(files.sparkSession, _WRITE_SETTINGS):
        return counts.agg(F.sum("written")).first()[0] or 0


def read_named_files(files: DataFrame, root: str) -> DataFrame:
    """Add the bytes of ``root/name`` to each row as ``content``; null if the file is missing."""
    root_uri = arrow_uri(files.sparkSession, root)
    concurrency = _requests_per_task(root_uri)

    def read_file(file_system: FileSystem, path: str) -> bytes | None:
        try:
            with file_system.open_input_file(path) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def prefetch_files(
        file_system: FileSystem, paths: list[str]
    ) -> Iterator[bytes | None]:
        with ThreadPoolExecutor(concurrency) as pool:
            pending = deque()
            for path in paths:
                pending.append(pool.submit(read_file, file_system, path))
                if len(pending) > 2 * concurrency:
                    yield pending.popleft().result()
            yield from (future.result() for future in pending)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = FileSystem.from_uri(root_uri)
        for batch in batches:
            paths = [f"{base}/{name}" for name in batch["name"].to_pylist()]
            buffer, buffered_bytes = [], 0
            for stop, content in enumerate(prefetch_files(file_system, paths), start=1):
                buffer.append(content)
                buffered_bytes += len(content or b"")
                if buffered_bytes >= _BATCH_BYTES or stop == len(batch):
                    batch_slice = batch[stop - len(buffer) : stop]
                    yield batch_slice.append_column(
                        "content", pa.array(buffer, pa.binary())
                    )
                    buffer, buffered_bytes = [], 0

    return files.mapInArrow(
        read_batches, StructType(list(files.schema)).add("content", "binary")
    )
