"""Binary files that tasks write to, and map from, the shared working folder."""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

from plantlens.sources.sinks import workspace_path


def mounted_folder(spark: SparkSession, name: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` as a path for ordinary file calls.

    The files are memory-mapped, so the shared folder has to be mounted on every machine
    (NFS, Lustre, a FUSE mount and the like); another store raises an error.
    """
    where = urlparse(workspace_path(spark, name))
    if where.scheme not in ("", "file"):
        raise ValueError(f"{name}: spark.checkpoint.dir must be a mounted folder (file:///...), not {where.scheme}://")
    path = unquote(where.path)
    os.makedirs(path, exist_ok=True)
    return path


def write_whole(path: str, *parts) -> None:
    """Writes a file under its final name only when it is complete, so a repeated or
    abandoned task never leaves a partial one."""
    draft = f"{path}.{uuid.uuid4().hex}"
    with open(draft, "wb") as file:
        for part in parts:
            file.write(part)
    os.replace(draft, path)
