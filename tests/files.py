"""Helpers for writing test files and detecting file changes."""

from __future__ import annotations

from pathlib import Path


def write_csv_files(directory: Path, **files: list[str]) -> str:
    """Write each list of lines to ``NAME.csv`` and return the directory path."""
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def snapshot(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
    assert mtimes, f"{directory} holds no files"
    return mtimes


def crash(*_arguments: object) -> None:
    """Simulate a process crash when patched in for a file operation."""
    raise RuntimeError("a made-up crash")
