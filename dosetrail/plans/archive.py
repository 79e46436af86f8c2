"""Archiving: move consumed logs out of the landing tree, keeping their relative paths.

Moves run on the executors, one task per partition of the file list, through the pyarrow
filesystem layer (local, HDFS or object stores by URI). A move is skipped when the source is
gone, so archiving is idempotent and can be retried after a failure; a file that the archive already
holds is never overwritten. Landing tree and archive must be on one file system, as files are renamed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrail.sources.tree import file_system, spread


def consumed_files(files: DataFrame, journal: DataFrame, archive_root: str) -> DataFrame:
    """Files still listed whose path has a committed journal row, with the smallest such run."""
    committed = journal.where(F.col("committed_at").isNotNull()).groupBy("path").agg(
        F.min("run_id").alias("run_id")
    )
    return archive_paths(files.select("path").join(committed, "path"), archive_root).select(
        "path", "archive_path", F.col("run_id").cast("long")
    )


def archive_paths(files: DataFrame, archive_root: str) -> DataFrame:
    """``files`` with archive_path, the place of each path below the archive root."""
    return files.withColumn("archive_path", F.concat(F.lit(archive_root.rstrip("/") + "/"), F.col("path")))


def _mover(landing_root: str):
    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(landing_root)
        for pdf in batches:
            moved = []
            for src_rel, dst in zip(pdf["path"], pdf["archive_path"]):
                src = f"{base.rstrip('/')}/{src_rel}"
                dst_fs, dst_path = pafs.FileSystem.from_uri(dst) if "://" in dst else (filesystem, dst)
                if not dst_fs.equals(filesystem):
                    raise ValueError("the archive must be on the file system of the landing tree")
                found, taken = (x.type != pafs.FileType.NotFound for x in filesystem.get_file_info([src, dst_path]))
                if taken or not found:
                    moved.append(False)
                    continue
                filesystem.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
                filesystem.move(src, dst_path)
                moved.append(True)
            yield pd.DataFrame({"path": pdf["path"], "moved": moved})

    return move


def move_files(plan: DataFrame, landing_root: str) -> DataFrame:
    """Move ``landing_root/path`` to ``archive_path`` for every row; returns (path, moved)."""
    return plan.select("path", "archive_path").mapInPandas(_mover(landing_root), "path string, moved boolean")


def move_folders(folders: DataFrame, landing_root: str, archive_root: str) -> DataFrame:
    """Move whole folders below ``landing_root`` to the same place below ``archive_root``; returns (path, moved).

    ``folders`` has path, files and size_bytes, as they were when the files were listed. A folder that holds
    something else by now stays. Where the archive has a folder of that name already, only what it lacks is
    added, and the rest stays.
    """

    def merge(system, source: str, target: str) -> bool:
        from pyarrow import fs as pafs

        found = system.get_file_info(target).type
        if found == pafs.FileType.NotFound:
            system.create_dir(target.rsplit("/", 1)[0], recursive=True)
            system.move(source, target)
            return True
        if found != pafs.FileType.Directory or system.get_file_info(source).type != pafs.FileType.Directory:
            return False
        entries = system.get_file_info(pafs.FileSelector(source))
        return all([merge(system, x.path, f"{target}/{x.base_name}") for x in entries])

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        system, base = file_system(landing_root)
        archive = file_system(archive_root)[1]
        for rows in batches:
            moved = []
            for row in rows.itertuples():
                source = f"{base}/{row.path}"
                inside = system.get_file_info(pafs.FileSelector(source, allow_not_found=True, recursive=True))
                sizes = [x.size for x in inside if x.type == pafs.FileType.File]
                same = len(sizes) == row.files > 0 and sum(sizes) == row.size_bytes
                moved.append(same and merge(system, source, f"{archive}/{row.path}"))
            yield pd.DataFrame({"path": rows["path"], "moved": moved})

    return spread(folders).mapInPandas(move, "path string, moved boolean")


def archive_consumed_files(
    files: DataFrame, journal: DataFrame, archive_root: str, landing_root: str | None = None
) -> DataFrame:
    """The consumed files with their archive paths; moves them when a landing root is given."""
    plan = consumed_files(files, journal, archive_root)
    if landing_root is not None:
        move_files(plan, landing_root).agg(F.count_if("moved")).collect()
    return plan


__all__ = ["archive_consumed_files", "archive_paths", "consumed_files", "move_files", "move_folders"]
