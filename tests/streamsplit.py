"""Split a table into ordered Parquet files so a stream reads it in several micro-batches."""

import os
import time

import pyarrow.parquet as pq


def split_table(src: str, dest: str, order: list[str], parts: int) -> list[str]:
    """Write ``parts`` files of ``src`` sorted by ``order`` into a staging folder; return paths."""
    table = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    os.makedirs(dest, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def release(paths: list[str], into: str) -> None:
    """Move staged files into the streamed folder, oldest first, with rising mtimes."""
    os.makedirs(into, exist_ok=True)
    base = time.time() - 10_000
    for i, p in enumerate(paths):
        target = os.path.join(into, os.path.basename(p))
        os.replace(p, target)
        stamp = base + i + len(os.listdir(into))
        os.utime(target, (stamp, stamp))
