"""Landing folders on disk: read them into the landing tables, and write batches out as folders.

Layout of one batch::

    <landing_root>/<batch_id>/metadata.csv     header ``filename,label``, one line per image
    <landing_root>/<batch_id>/images/<file>    normally a 28x28 8-bit gray PNG

Reading keeps what Spark's own file sources would hide: zero-byte files and names starting with
``.`` or ``_`` are listed like any other entry, and sub-folders are reported as directories.
Folder and file access runs on executors through ``pyarrow.fs``, so any file system it supports
(local, HDFS, S3, ...) works. Only the list of batch folder names is built on the driver.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import posixpath
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.session import materialize
from pixledger.sources.tables import LANDED_FILES, LANDING_BATCHES, MANIFEST_ROWS, LandingTables

# Ship these helpers to executors by value, so workers need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST_NAME = "metadata.csv"
IMAGES_DIR = "images"
# Batch folders listed per task when probing folders and reading manifests.
BATCHES_PER_TASK = 64


def _fs(root: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(root)


def _mtime(info) -> dt.datetime | None:
    m = info.mtime
    if m is None:
        return None
    return m if m.tzinfo else m.replace(tzinfo=dt.timezone.utc)


def list_batch_folders(root: str) -> list[str]:
    """Names of the folders directly under a landing root."""
    from pyarrow import fs

    filesystem, base = _fs(root)
    infos = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    return sorted(i.base_name for i in infos if i.type == fs.FileType.Directory)


def _first_line(stream) -> bytes:
    """The bytes before the first line feed, however many."""
    pieces = []
    while piece := stream.read(64 * 1024):
        line, line_feed, _ = piece.partition(b"\n")
        pieces.append(line)
        if line_feed:
            break
    return b"".join(pieces)


def _probe(root: str):
    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = _fs(root)
        for frame in frames:
            out = []
            for batch_id in frame["batch_id"]:
                folder = posixpath.join(base, batch_id)
                manifest, images, top = filesystem.get_file_info(
                    [posixpath.join(folder, MANIFEST_NAME), posixpath.join(folder, IMAGES_DIR), folder]
                )
                has_manifest = manifest.type == fs.FileType.File
                header = None
                if has_manifest:
                    with filesystem.open_input_stream(manifest.path) as stream:
                        header = _first_line(stream).decode("utf-8", errors="replace")
                out.append(
                    dict(
                        batch_id=batch_id,
                        landing_root=root.rstrip("/"),
                        landed_at=_mtime(manifest) if has_manifest else _mtime(top),
                        has_manifest=has_manifest,
                        has_images_dir=images.type == fs.FileType.Directory,
                        manifest_header=header,
                        uploader=None,
                    )
                )
            yield pd.DataFrame(out, columns=LANDING_BATCHES.fieldNames())

    return probe


def _list_images(root: str):
    def list_images(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = _fs(root)
        for frame in frames:
            for batch_id in frame["batch_id"]:
                folder = posixpath.join(base, batch_id, IMAGES_DIR)
                infos = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
                rows = [
                    dict(
                        batch_id=batch_id,
                        filename=i.base_name,
                        entry_type="file" if i.type == fs.FileType.File else "directory",
                        size_bytes=i.size if i.type == fs.FileType.File else None,
                        modified_at=_mtime(i),
                    )
                    for i in infos
                ]
                yield pd.DataFrame(rows, columns=["batch_id", "filename", "entry_type", "size_bytes", "modified_at"])

    return list_images


def _read_contents(root: str):
    def read_contents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for frame in frames:
            contents = []
            for batch_id, name, kind in zip(frame["batch_id"], frame["filename"], frame["entry_type"]):
                if kind != "file":
                    contents.append(None)
                    continue
                with filesystem.open_input_stream(posixpath.join(base, batch_id, IMAGES_DIR, name)) as stream:
                    contents.append(stream.read())
            frame = frame.copy()
            frame["content"] = contents
            yield frame[LANDED_FILES.fieldNames()]

    return read_contents


def _read_manifests(root: str):
    def read_manifests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for frame in frames:
            for batch_id in frame["batch_id"]:
                with filesystem.open_input_stream(posixpath.join(base, batch_id, MANIFEST_NAME)) as stream:
                    text = stream.read().decode("utf-8", errors="replace")
                rows = []
                for line_no, fields in enumerate(csv.reader(io.StringIO(text, newline="")), start=1):
                    if line_no == 1:
                        continue
                    rows.append(
                        dict(
                            batch_id=batch_id,
                            line_no=line_no,
                            filename=fields[0] if len(fields) >= 1 else None,
                            label=fields[1] if len(fields) >= 2 else None,
                            n_fields=len(fields),
                        )
                    )
                yield pd.DataFrame(rows, columns=MANIFEST_ROWS.fieldNames())

    return read_manifests


def read_landing(spark: SparkSession, root: str, batch_ids: list[str] | None = None) -> LandingTables:
    """The landing tables of every batch folder under ``root`` (or of ``batch_ids``)."""
    names = batch_ids if batch_ids is not None else list_batch_folders(root)
    tasks = max(1, (len(names) + BATCHES_PER_TASK - 1) // BATCHES_PER_TASK)
    folders = spark.createDataFrame([(n,) for n in names], "batch_id string").repartition(tasks)
    # Probed once and written, so every later read sees the same folder state.
    batches = materialize(folders.mapInPandas(_probe(root), LANDING_BATCHES))
    listing_schema = "batch_id string, filename string, entry_type string, size_bytes bigint, modified_at timestamp"
    listed = batches.filter(F.col("has_images_dir")).select("batch_id").mapInPandas(_list_images(root), listing_schema)
    # Spread the names of a large folder over many tasks before any bytes are read.
    files = listed.repartition(F.col("batch_id"), F.col("filename")).mapInPandas(_read_contents(root), LANDED_FILES)
    manifests = batches.filter(F.col("has_manifest")).select("batch_id").mapInPandas(_read_manifests(root), MANIFEST_ROWS)
    tables = LandingTables(spark, root)
    tables._cache.update({"landing_batches": batches, "landed_files": files, "manifest_rows": manifests})
    return tables


# -- writing batches out as folders ------------------------------------------------------------------


def _write_atomic(filesystem, path: str, data: bytes) -> None:
    """Write to a temporary name in the same folder, then rename; a retried task just rewrites."""
    folder, name = posixpath.split(path)
    filesystem.create_dir(folder, recursive=True)
    tmp = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, path)


def _image_writer(root: str):
    def write_images(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for frame in frames:
            for batch_id, name, content in zip(frame["batch_id"], frame["filename"], frame["content"]):
                _write_atomic(filesystem, posixpath.join(base, batch_id, IMAGES_DIR, name), bytes(content))
            yield pd.DataFrame({"batch_id": frame["batch_id"], "written": True})

    return write_images


def _manifest_writer(root: str):
    def write_manifests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Stream each batch's lines, already in row order, into its manifest file."""
        filesystem, base = _fs(root)
        current, out, tmp, lines = None, None, None, 0

        def close():
            if current is not None:
                out.close()
                filesystem.move(tmp, posixpath.join(base, current, MANIFEST_NAME))

        done = []
        for frame in frames:
            for batch_id, name, label in zip(frame["batch_id"], frame["filename"], frame["label"]):
                if batch_id != current:
                    close()
                    if current is not None:
                        done.append((current, lines))
                    current, lines = batch_id, 0
                    folder = posixpath.join(base, batch_id)
                    filesystem.create_dir(folder, recursive=True)
                    tmp = posixpath.join(folder, f".{MANIFEST_NAME}.{uuid.uuid4().hex}.tmp")
                    out = filesystem.open_output_stream(tmp)
                    out.write(b"filename,label\n")
                buffer = io.StringIO(newline="")
                csv.writer(buffer, lineterminator="\n").writerow([name, label])
                out.write(buffer.getvalue().encode("utf-8"))
                lines += 1
        close()
        if current is not None:
            done.append((current, lines))
        yield pd.DataFrame(done, columns=["batch_id", "lines"])

    return write_manifests


def write_landing(batches: DataFrame, root: str) -> DataFrame:
    """Write rows (batch_id, row_number, filename, label, content) as landing folders under ``root``.

    Images are written in parallel, one file per row. A manifest is one file by nature: each
    batch's narrow (filename, label) lines are sorted into one task and streamed to the file
    there, so no batch is ever held in memory whole. Returns (batch_id, lines) per batch once
    everything is written.
    """
    written = batches.select("batch_id", "filename", "content").mapInPandas(
        _image_writer(root), "batch_id string, written boolean"
    )
    written.write.format("noop").mode("overwrite").save()
    lines = (
        batches.select("batch_id", "row_number", "filename", "label")
        .repartition(F.col("batch_id"))
        .sortWithinPartitions("batch_id", "row_number")
    )
    return lines.mapInPandas(_manifest_writer(root), "batch_id string, lines bigint")


def _object_writer(root: str):
    def write_objects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = _fs(root)
        for frame in frames:
            written = []
            for path, content in zip(frame["object_path"], frame["content"]):
                target = posixpath.join(base, path)
                if filesystem.get_file_info(target).type != fs.FileType.NotFound:
                    written.append(False)
                    continue
                _write_atomic(filesystem, target, bytes(content))
                written.append(True)
            yield pd.DataFrame({"object_path": frame["object_path"], "written": written})

    return write_objects


def export_objects(store: DataFrame, root: str) -> DataFrame:
    """Write each stored object as a file ``<root>/<object_path>``; never overwrite a present file.

    Returns (object_path, written): false when the file was already there. Paths are spread over
    tasks by hash, so each path has exactly one writer.
    """
    return (
        store.select("object_path", "content")
        .repartition(F.col("object_path"))
        .mapInPandas(_object_writer(root), "object_path string, written boolean")
    )
