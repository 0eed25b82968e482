"""Readers and writers: raw CSV fixes, staged fixes, trajectories, vendor feed lines."""

from tripline.sources.files import (
    STAGED_FIXES_DIR,
    TRAJECTORIES_DIR,
    UnsupportedFormatError,
    read_table,
    scan_csv,
    scan_staged,
    scan_trajectories,
    write_fixes,
    write_trajectories,
)
from tripline.sources.workspace import new_run_folder, shared_root

__all__ = [
    "STAGED_FIXES_DIR",
    "TRAJECTORIES_DIR",
    "UnsupportedFormatError",
    "new_run_folder",
    "read_table",
    "scan_csv",
    "scan_staged",
    "scan_trajectories",
    "shared_root",
    "write_fixes",
    "write_trajectories",
]
