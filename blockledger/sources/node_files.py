"""A node's own folder of block files as a Spark data source.

A node keeps blocks in ``blkNNNNN.dat`` files. Newer nodes mask them: the byte at
position p is stored as its exclusive or with byte p mod 8 of the key in
``xor.dat``. A large file is read by several tasks, each with a range of it; a
record belongs to the range it starts in. Only its lengths tell where
records start, so a task first follows those from the start of the file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from blockledger.functions.wire import BLOCK_MAGIC, DecodeError

KEY_FILE, KEY_BYTES = "xor.dat", 8
FRAME = 8
RANGE_BYTES = 32 << 20
# Block bytes in one batch of rows; a single larger block is a batch of its own.
BATCH_BYTES = 8 << 20
RECORDS = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("block", pa.binary())])


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there. Spark writes local URIs with one slash."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def unmasked(data: bytes, position: int, key: bytes) -> bytes:
    """Bytes read at ``position`` of a file, without its mask; masks them if they have none."""
    turned = np.roll(np.frombuffer(key, np.uint8), -(position % KEY_BYTES))
    return (np.frombuffer(data, np.uint8) ^ np.resize(turned, len(data))).tobytes()


def is_padding(data: bytes, position: int, key: bytes) -> bool:
    """Whether unmasked bytes read at ``position`` are zeros, each stored with the mask or without."""
    stored = np.frombuffer(unmasked(data, position, key), np.uint8)
    return not np.any((stored != 0) & (np.frombuffer(data, np.uint8) != 0))


@dataclass
class FileRange(InputPartition):
    path: str
    start: int
    end: int
    size: int
    key: bytes


def range_records(file, part: FileRange) -> Iterator[tuple[int, bytes]]:
    """``(offset, block)`` of each record that starts in the range."""

    def read(position: int, length: int) -> bytes:
        return unmasked(file.read_at(length, position), position, part.key)

    position = 0
    while position < part.end:
        head = read(position, FRAME)
        if not unmasked(head, position, part.key).strip(b"\0") or head[:4] != BLOCK_MAGIC and is_padding(head, position, part.key):
            begin = max(position, part.start)
            if not is_padding(read(begin, part.end - begin), begin, part.key):
                raise DecodeError(f"data after the padding of {part.path} at byte {position}", position)
            return
        length = int.from_bytes(head[4:], "little")
        if head[:4] != BLOCK_MAGIC or position + FRAME + length > part.size:
            raise DecodeError(f"malformed block record in {part.path} at byte {position}", position)
        if position >= part.start:
            yield position, read(position + FRAME, length)
        position += FRAME + length


class NodeFilesReader(DataSourceReader):
    def __init__(self, folder: str, range_bytes: int):
        self.folder, self.range_bytes = folder, range_bytes

    def partitions(self) -> list[FileRange]:
        system, folder = open_folder(self.folder)
        files = {f.base_name: f for f in system.get_file_info(fs.FileSelector(folder)) if f.is_file}
        key = bytes(KEY_BYTES)
        if KEY_FILE in files:
            with system.open_input_file(files[KEY_FILE].path) as file:
                key = file.read()
            if len(key) != KEY_BYTES:
                raise ValueError(f"{files[KEY_FILE].path} doesn't hold a key of {KEY_BYTES} bytes")
        return [FileRange(f.path, start, min(start + self.range_bytes, f.size), f.size, key)
                for name, f in sorted(files.items()) if re.fullmatch(r"blk\d+\.dat", name)
                for start in range(0, f.size, self.range_bytes)]

    def read(self, part: FileRange) -> Iterator[pa.RecordBatch]:
        if part is None:
            return
        rows, size = [], 0
        with open_folder(self.folder)[0].open_input_file(part.path) as file:
            for offset, block in range_records(file, part):
                rows.append((part.path, offset, block))
                size += len(block)
                if size > BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        yield _batch(rows)


def _batch(rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(RECORDS.names, row)) for row in rows], RECORDS)


class NodeFiles(DataSource):
    """``spark.read.format("node_blocks").load(folder)``; ``rangeBytes`` sets how much of a file one task reads."""

    @classmethod
    def name(cls) -> str:
        return "node_blocks"

    def schema(self) -> str:
        return "path string, offset long, block binary"

    def reader(self, schema) -> NodeFilesReader:
        return NodeFilesReader(self.options["path"], int(self.options.get("rangeBytes", RANGE_BYTES)))


def read_node_files(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per block record of a node's folder: ``path``, ``offset`` and the serialized ``block``, unmasked."""
    spark.dataSource.register(NodeFiles)
    return spark.read.format(NodeFiles.name()).option("rangeBytes", range_bytes).load(folder)
