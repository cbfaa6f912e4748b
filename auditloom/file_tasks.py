"""Per-file operations that Spark has no built-in for: decompression, and listing, reading and writing files by path.

They run inside tasks on Arrow batches. The module is pickled by value, so
executors do not need the package installed.
"""

from __future__ import annotations

import errno
import gzip
import hashlib
import io
import posixpath
import re
import struct
import sys
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

from auditloom.functions.paths import PATH_TRAVERSAL_PATTERN

# Keep batches small: each executor core runs a Python worker, which holds several copies of a batch while sending it.
BATCH_BYTES = 2**20
BATCH_ENTRIES = 10_000

# Each file becomes a single column value. Larger files are flagged so that they cannot fail the job.
MAX_INFLATED_BYTES = 2**29
TOO_LARGE = b"\xfftoo large"

# Folder for files with an unsafe or invalid path. A sidecar file next to each one records the original path.
RENAMED_FOLDER, PATH_NOTE = "_renamed", ".path"

ENTRY_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("is_folder", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)

# Errors caused by an invalid file name. Any other error fails the task, and Spark retries it.
_NAME_ERRORS = (
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.EILSEQ,
)


def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    store, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )
    return store, root.rstrip("/")


def _to_arrow_array(bodies: list[bytes | None]) -> pa.Array:
    """Convert file bodies to a binary array. A single body may be very large, so it is wrapped zero-copy."""
    if len(bodies) > 1 or not bodies[0]:
        return pa.array(bodies, pa.binary())
    offsets = struct.pack("=2i", 0, len(bodies[0]))
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(offsets), pa.py_buffer(bodies[0])]
    )


def _batch_bodies(bodies: Iterable[bytes | None]) -> Iterator[pa.Array]:
    """Batch file bodies into arrays of at most `BATCH_BYTES`. An oversized body gets its own array."""
    buffer, buffered_bytes = [], 0
    for body in bodies:
        size = len(body or b"")
        if buffer and buffered_bytes + size > BATCH_BYTES:
            yield _to_arrow_array(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(body)
        buffered_bytes += size
        # Flush a full batch before reading the next file.
        if buffered_bytes >= BATCH_BYTES:
            yield _to_arrow_array(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_arrow_array(buffer)


def _decompress(data: bytes | None) -> bytes | None:
    if not data:
        return None
    buffer = io.BytesIO()
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(data)) as gzip_file:
            while buffer.write(gzip_file.read(2**18)):
                if buffer.tell() > MAX_INFLATED_BYTES:
                    return TOO_LARGE
    except (gzip.BadGzipFile, EOFError, zlib.error):
        return None
    return buffer.getvalue()


def inflate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `gz_bytes` with the decompressed `content`, which is null if any gzip member is truncated or corrupt."""
    for batch in batches:
        remaining = batch.drop_columns("gz_bytes")
        for bodies in _batch_bodies(
            _decompress(compressed.as_py()) for compressed in batch["gz_bytes"]
        ):
            yield remaining.slice(0, len(bodies)).append_column("content", bodies)
            remaining = remaining.slice(len(bodies))


def _read(store: fs.FileSystem, path: str) -> bytes | None:
    try:
        with store.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except OSError as error:
        if (
            isinstance(error, FileNotFoundError)
            or error.errno in _NAME_ERRORS
            or not store.get_file_info(path).is_file
        ):
            return None
        raise


def _renamed(path: str) -> str:
    extension = re.search(r"(?:\.[a-z]{1,8})?\Z", path)[0]
    return f"{RENAMED_FOLDER}/{hashlib.sha256(path.encode()).hexdigest()}{extension}"


def _resolve_original_path(store: fs.FileSystem, root: str, path: str) -> str | None:
    """Return the original path for a renamed file, None for its sidecar, and `path` for any other file."""
    if not re.match(f"{RENAMED_FOLDER}/[0-9a-f]{{64}}", path):
        return path
    renamed_path = path.removesuffix(PATH_NOTE)
    original_path = (_read(store, f"{root}/{renamed_path}{PATH_NOTE}") or b"").decode(
        errors="replace"
    )
    if _renamed(original_path) != renamed_path:
        return path
    return original_path if path == renamed_path else None


def _list_entries(
    store: fs.FileSystem, root: str, folder: str, levels: int | None
) -> Iterator[dict]:
    selector = fs.FileSelector(
        f"{root}/{folder}".rstrip("/"), allow_not_found=True, recursive=levels is None
    )
    for info in store.get_file_info(selector):
        path = info.path[len(root) :].lstrip("/")
        if info.is_file:
            if (path := _resolve_original_path(store, root, path)) is not None:
                yield {
                    "file_path": path,
                    "is_folder": False,
                    "size_bytes": info.size,
                    "modified_at": info.mtime,
                }
        elif levels == 1:
            yield {"file_path": path, "is_folder": True}
        elif levels:
            yield from _list_entries(store, root, path, levels - 1)


def descend(
    uri: str, levels: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder entry into its contents up to `levels` deep, or into all its files if `levels` is None."""
    store, root = _open_store(uri)
    buffer = []
    for batch in batches:
        for entry in batch.to_pylist():
            for child in (
                _list_entries(store, root, entry["file_path"], levels)
                if entry["is_folder"]
                else [entry]
            ):
                buffer.append(child)
                if len(buffer) == BATCH_ENTRIES:
                    yield pa.RecordBatch.from_pylist(buffer, ENTRY_SCHEMA)
                    buffer = []
    yield pa.RecordBatch.from_pylist(buffer, ENTRY_SCHEMA)


def fetch(uri: str, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Read the bytes of each path under `uri`, yielding null for files that have expired since they were listed."""
    store, root = _open_store(uri)

    def read_file(path: str) -> bytes | None:
        body = (
            None
            if re.search(PATH_TRAVERSAL_PATTERN, path)
            else _read(store, f"{root}/{path}")
        )
        return _read(store, f"{root}/{_renamed(path)}") if body is None else body

    for paths in batches:
        yield from _batch_bodies(map(read_file, paths.to_pylist()))


def _temp_path(path: str) -> str:
    """Return a temp path that is unique among running tasks but deterministic, so a rerun cleans up orphaned files."""
    task_context = TaskContext.get()
    name = hashlib.sha256(path.encode()).hexdigest()[:16]
    return f"{posixpath.dirname(path)}/.draft-{name}-{task_context.partitionId()}-{task_context.attemptNumber()}"


def _write(store: fs.FileSystem, path: str, body: bytes) -> None:
    with store.open_output_stream(path, compression=None) as stream:
        stream.write(body)


def _write_atomically(store: fs.FileSystem, path: str, body: bytes) -> None:
    temp_path = _temp_path(path)
    store.create_dir(posixpath.dirname(path))
    _write(store, temp_path, body)
    try:
        store.move(temp_path, path)
    except OSError:
        store.delete_file(temp_path)
        raise


def _store_file(store: fs.FileSystem, path: str, body: bytes) -> bool:
    # Object store uploads are already atomic. Other file systems need a temp file and a rename.
    write_fn = _write if store.type_name in ("s3", "gcs") else _write_atomically
    try:
        write_fn(store, path, body)
    except OSError as error:
        if error.errno in _NAME_ERRORS:
            return False
        raise
    return True


def store_files(
    uri: str, compress: bool, rename: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each `_content` to its `_path` under `uri`, and replace both columns with a `stored` flag."""
    store, root = _open_store(uri)

    def try_store(path: str, body: bytes | None) -> bool | None:
        if body is None:
            return None
        if compress:
            body = gzip.compress(body, compresslevel=6, mtime=0)
        if not re.search(PATH_TRAVERSAL_PATTERN, path) and _store_file(
            store, f"{root}/{path}", body
        ):
            return True
        fallback = f"{root}/{_renamed(path)}"
        return (
            rename
            and _store_file(store, fallback + PATH_NOTE, path.encode())
            and _store_file(store, fallback, body)
        )

    for batch in batches:
        stored = [
            try_store(path.as_py(), body.as_py())
            for path, body in zip(batch["_path"], batch["_content"])
        ]
        yield batch.drop_columns(["_path", "_content"]).append_column(
            "stored", pa.array(stored, pa.bool_())
        )


def parquet_file(with_checksums: bool, name: pa.Table, rows: pa.Table) -> pa.Table:
    """Serialize `rows` to a Parquet file and return its `path` and `content`. Both tables have a file name column.

    On a local file system, Hadoop verifies a file against a hidden sidecar that holds one CRC per 512 bytes.
    """
    path, sink = name[0][0].as_py(), io.BytesIO()
    pq.write_table(rows.drop_columns(name.column_names), sink)
    files = {path: (body := sink.getvalue())}
    if with_checksums:
        crcs = [
            zlib.crc32(body[start : start + 512]) for start in range(0, len(body), 512)
        ]
        folder, file_name = posixpath.split(path)
        files[posixpath.join(folder, f".{file_name}.crc")] = struct.pack(
            f">4sI{len(crcs)}I", b"crc", 512, *crcs
        )
    return pa.table({"path": list(files), "content": list(files.values())})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
