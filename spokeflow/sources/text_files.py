"""Sinks for text reports: single named files, folders of part files, or the console.

Files are staged and then renamed over the existing ones, so readers never see a partial file. ``_SUCCESS`` is absent
during the commit, so its presence means all files come from the same run. A killed run may leave hidden files behind,
but their names are deterministic, so the next run overwrites them and they do not accumulate. Nothing is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame

from spokeflow.plans.concurrency import run_concurrently
from spokeflow.sources.locations import Location, shared_folder, staging_folder

COMPLETE_MARKER = "_SUCCESS"
_IN_PROGRESS_MARKER = "_PUBLISHING"

# Accepts a mapping from each report's file name to its lines, a DataFrame with a single string column.
ReportSink = Callable[[Mapping[str, DataFrame]], None]


def folder_sink(output: Location) -> ReportSink:
    """Return a sink that publishes each report as a single file in ``output``."""
    return partial(publish_files, output=output)


def parts_sink(output: Location) -> ReportSink:
    """Return a sink that publishes each report as a folder of part files, for reports too large for one file."""

    def write_lines(lines: DataFrame, folder: Location) -> None:
        lines.write.text(folder.path, compression="none")

    def write_reports(reports: Mapping[str, DataFrame]) -> None:
        writers = {
            name.removesuffix(".txt"): partial(write_lines, lines)
            for name, lines in reports.items()
        }
        publish_folders(writers, output)

    return write_reports


def console_sink(reports: Mapping[str, DataFrame]) -> None:
    """Print every report line, fetching one partition at a time."""
    for lines in reports.values():
        for (line,) in lines.toLocalIterator():
            print(line)


def publish_files(reports: Mapping[str, DataFrame], output: Location) -> None:
    """Write each report as a single headerless file, atomically replacing any existing one."""
    with _staging_folder(output) as staging_dir:
        write_tasks = (
            partial(_write_single_file, lines, staging_dir / name)
            for name, lines in reports.items()
        )
        _commit_files(
            dict(zip(reports, run_concurrently(output.spark, *write_tasks))), output
        )


def publish_folders(
    writers: Mapping[str, Callable[[Location], None]], output: Location
) -> None:
    """Overwrite subfolders of ``output`` with the uncompressed text, CSV or JSON part files from ``writers``.

    Part files are numbered sequentially, so a rerun overwrites the existing ones and truncates any left over.
    """
    with _staging_folder(output) as staging_dir:
        run_concurrently(
            output.spark,
            *(partial(write, staging_dir / name) for name, write in writers.items()),
        )
        files = {}
        for name in writers:
            folder = staging_dir / name
            parts = {
                f"part-{i:05d}.{part.rpartition('.')[2]}": folder / part
                for i, part in enumerate(folder.names())
            }
            for existing in (output / name).names():
                if not re.fullmatch(r"part-\d+\.\w+", existing):
                    raise FileExistsError(
                        f"{output / name} holds {existing}, which is not a part of an earlier run"
                    )
                if existing not in parts:
                    parts[existing] = folder / f"empty-{existing}"
                    parts[existing].write_text("")
            (output / name).make_folder()
            files |= {f"{name}/{part}": file for part, file in parts.items()}
        _commit_files(files, output)


def require_complete(output: Location) -> None:
    if not (output / COMPLETE_MARKER).exists():
        raise FileNotFoundError(
            f"{output} was not published completely; run its job again"
        )


def _staging_folder(output: Location) -> AbstractContextManager[Location]:
    """Return a staging folder outside ``output`` but on the same file system, so files can be renamed into it."""
    shared_dir = shared_folder(output.spark)
    return staging_folder(
        shared_dir if shared_dir.on_same_file_system(output) else output.parent
    )


def _commit_files(files: Mapping[str, Location], output: Location) -> None:
    """Move staged files to their final paths in ``output``."""
    output.make_folder()
    # A move across local disks is a non-atomic copy, so place each file next to its target before the final rename.
    pending_files = {path: output / f"_next.{path.replace('/', '.')}" for path in files}
    for path, file in files.items():
        file.replace(pending_files[path])
    complete_marker = output / COMPLETE_MARKER
    in_progress_marker = output / _IN_PROGRESS_MARKER
    if complete_marker.exists():
        complete_marker.replace(in_progress_marker)
    elif not in_progress_marker.exists():
        in_progress_marker.write_text("")
    for path, file in pending_files.items():
        file.replace(output / path)
    in_progress_marker.replace(complete_marker)


def _write_single_file(lines: DataFrame, folder: Location) -> Location:
    """Write part files in parallel, then concatenate them into a single file."""
    parts_dir = folder / "parts"
    lines.write.text(parts_dir.path, compression="none")
    parts = [parts_dir / name for name in parts_dir.names()]
    if len(parts) == 1:
        return parts[0]
    if parts_dir.can_concatenate():
        merged_file = parts_dir / "whole"
        merged_file.concatenate([part for part in parts if part.size()])
        return merged_file
    # File systems without concat support need a single writer task, which only copies already computed lines.
    coalesced_dir = folder / "copy"
    lines.sparkSession.read.text(parts_dir.path).coalesce(1).write.text(
        coalesced_dir.path, compression="none"
    )
    return coalesced_dir / coalesced_dir.names()[0]
