"""Helpers for adding input data incrementally during a test."""

import gzip
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Synthetic readings: a normal walk and an extreme outlier.
WALK, ABSURD = (
    json.dumps(
        {
            "timestamp": "2025-03-08 10:00:00.5",
            "signal_1": a,
            "signal_2": b,
            "signal_3": c,
        }
    )
    for a, b, c in ((300, 3, 6000), (9e4, 0, 65535))
)


class GrowingTable:
    """A mirror of a data directory in which one table starts empty and can be appended to."""

    def __init__(self, source_dir: str, folder: Path, name: str):
        self.rows = pq.read_table(f"{source_dir}/{name}.parquet")
        self.data_dir = str(folder)
        self._table = folder / f"{name}.parquet"
        self._table.mkdir(parents=True)
        for source_path in Path(source_dir).glob("*.parquet"):
            if source_path.name != self._table.name:
                (folder / source_path.name).symlink_to(source_path)

    def add(self, rows: pa.Table) -> None:
        """Append a Parquet file with a modification time one second after the previous file's."""
        file_index = len(list(self._table.iterdir()))
        pq.write_table(rows, path := self._table / f"{file_index}.parquet")
        os.utime(path, (1e9 + file_index,) * 2)

    def add_files(self, *source_files: str) -> None:
        self.add(self.rows.filter(pc.field("source_file").isin(source_files)))


def upload(folder: Path, name: str, *lines: str) -> Path:
    """Write a gzipped JSON Lines file atomically."""
    folder.mkdir(exist_ok=True)
    staging_path = folder / f"_{name}"
    staging_path.write_bytes(gzip.compress("\n".join(lines).encode()))
    return staging_path.rename(folder / name)
