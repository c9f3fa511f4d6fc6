"""Read and write individual files by name inside tasks, as Spark's writers can't set file names."""

import hashlib
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyarrow import NativeFile, fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from waymark.storage.folders import absolute_uri

# Memory budget for rollback while replacing a folder's files. The rest are backed up as file copies.
MAX_UNDO_BYTES = 16 << 20


def get_task_attempt() -> int:
    """Return the current task's zero-based attempt number, or 0 outside a task."""
    return context.attemptNumber() if (context := TaskContext.get()) else 0


@dataclass(frozen=True)
class FileStore:
    """A root folder shared by all executors. Folder paths under it are '' or start with '/'."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "FileStore":
        """Create a store at `path`, resolving the path the same way Spark does."""
        return cls(re.sub("^s3[an]:", "s3:", absolute_uri(spark, path)))

    def put(self, folder: str, name: str, data: bytes) -> None:
        """Atomically create or replace a file, so readers never see a partial write."""
        self.stage(folder, name, data)
        self.promote(folder, [(name, get_task_attempt())])

    def stage(self, folder: str, name: str, data: bytes) -> None:
        """Write a staging file and check that no directory occupies the target path.

        Staging files live in ROOT.drafts, next to the root, so the root contains only complete
        files even if a run is interrupted. Each task attempt has its own staging files, because
        attempts can overlap. Names are deterministic, so interrupted runs do not accumulate files.
        They are sharded across subfolders to avoid contention between tasks writing to one folder.
        """
        file_system = self._location[0]
        target = self._path(folder, name)
        self._write(self._draft(target, get_task_attempt()), data)
        target_type = file_system.get_file_info(target).type
        if target_type == fs.FileType.Directory:
            raise IsADirectoryError(f"a folder is in the way of {target}")
        if target_type == fs.FileType.NotFound:
            self._make_parent(target)

    def promote(self, folder: str, staged_files: Iterable[tuple[str, int]]) -> None:
        """Commit a folder's staged files, given as (name, task attempt), in order: all or nothing.

        If a rename fails, the files already moved return to staging and the originals are restored.
        A missing staging file is treated as already promoted, so this is idempotent.
        """
        file_system = self._location[0]
        targets = (
            (self._path(folder, name), attempt) for name, attempt in staged_files
        )
        moves = {target: self._draft(target, attempt) for target, attempt in targets}
        moves = {
            target: staged_path
            for target, staged_path in moves.items()
            if self._is_file(staged_path)
        }
        memory_backups = {}
        backup_paths = {}
        moved = []
        remaining_bytes = MAX_UNDO_BYTES
        try:
            for target, existing in zip(moves, file_system.get_file_info(list(moves))):
                if existing.is_file and existing.size <= remaining_bytes:
                    memory_backups[target], remaining_bytes = (
                        self._read(target),
                        remaining_bytes - existing.size,
                    )
                elif existing.is_file:
                    backup_paths[target] = self._spare(target)
                    file_system.copy_file(target, backup_paths[target])
            for target, staged_path in moves.items():
                if self._rename(staged_path, target):
                    moved.append(target)
        except OSError:
            for target in reversed(moved):
                if target in memory_backups:
                    backup_paths[target] = self._spare(target)
                    self._write(backup_paths[target], memory_backups[target])
                if target in backup_paths:
                    file_system.copy_file(target, moves[target])
                    file_system.move(backup_paths[target], target)
                else:
                    file_system.move(target, moves[target])
            raise
        finally:
            for backup_path in filter(self._is_file, backup_paths.values()):
                file_system.delete_file(backup_path)

    def get(self, folder: str, name: str) -> bytes:
        """Return a file's raw bytes."""
        return self._read(self._path(folder, name))

    def create(self, folder: str, name: str) -> NativeFile:
        """Open an output stream to a new file. Don't expose its name to readers until it is closed."""
        self._location[0].create_dir(self._path(folder))
        return self._location[0].open_output_stream(
            self._path(folder, name), compression=None
        )

    def open(self, folder: str, name: str) -> NativeFile:
        """Open a file for random-access reads."""
        return self._location[0].open_input_file(self._path(folder, name))

    def has(self, folder: str, name: str) -> bool:
        """Return whether the file exists."""
        return self._is_file(self._path(folder, name))

    def holds(self, folder: str, name: str, data: bytes) -> bool:
        """Return whether the file exists and its content equals `data`."""
        info = self._location[0].get_file_info(self._path(folder, name))
        return (
            info.is_file and info.size == len(data) and self.get(folder, name) == data
        )

    @property
    def can_touch(self) -> bool:
        """Whether a file's mtime can be set without rewriting it. False for object stores."""
        return isinstance(self._location[0], fs.LocalFileSystem)

    def touch(self, folder: str, name: str) -> None:
        """Set a file's modification time to now."""
        os.utime(self._path(folder, name))

    def children(self, folder: str) -> list[fs.FileInfo]:
        """List a folder's files and subfolders, non-recursively."""
        return self._location[0].get_file_info(fs.FileSelector(self._path(folder)))

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def _draft(self, target: str, attempt: int) -> str:
        digest = hashlib.sha256(target.encode()).hexdigest()
        return f"{self._path('')}.drafts/{digest[:2]}/{digest}.{attempt}"

    def _spare(self, target: str) -> str:
        return f"{self._draft(target, get_task_attempt())}.old"

    def _read(self, path: str) -> bytes:
        with self._location[0].open_input_file(path) as file:
            return file.read()

    def _write(self, path: str, data: bytes) -> None:
        try:
            stream = self._location[0].open_output_stream(path, compression=None)
        except FileNotFoundError:
            self._make_parent(path)
            stream = self._location[0].open_output_stream(path, compression=None)
        with stream:
            stream.write(data)

    def _make_parent(self, path: str) -> None:
        """Create the parent folder if it is missing.

        Check first, because creating a folder locks its parent even if the folder already exists.
        """
        file_system = self._location[0]
        parent = path.rpartition("/")[0]
        if file_system.get_file_info(parent).type != fs.FileType.Directory:
            file_system.create_dir(parent)

    def _is_file(self, path: str) -> bool:
        return self._location[0].get_file_info(path).is_file

    def _rename(self, staged_path: str, target: str) -> bool:
        """Move a staged file into place. Return False if a concurrent task attempt moved it first."""
        try:
            self._location[0].move(staged_path, target)
        except FileNotFoundError:
            if self._is_file(staged_path):
                raise
            return False
        return True

    def _path(self, folder: str, name: str = "") -> str:
        segments = [segment for segment in f"{folder}/{name}".split("/") if segment]
        if ".." in segments:
            raise ValueError(f"{folder}/{name} would leave {self.uri}")
        return "/".join([self._location[1].rstrip("/"), *segments])
