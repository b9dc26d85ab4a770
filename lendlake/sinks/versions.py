"""Folders of tables that change together: a reader sees a new version whole or not at all.

Every version is a folder of its own, `<root>/<random name>`. It counts once
`<root>/_versions/<number>` names it. That small file is written last and never
replaced, so a run that stops leaves the version before it in use, and of two
runs at once only one can publish.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of all published versions below `root`, the oldest first."""
    folder, files = _path(spark, f"{root}/_versions")
    if not files.exists(folder):
        return []
    found = sorted((s.getPath() for s in files.listStatus(folder)), key=lambda path: path.getName())
    names = []
    for path in found:
        with_name = files.open(path)
        names.append(bytes(with_name.readAllBytes()).decode())
        with_name.close()
    return [f"{root}/{name}" for name in names]


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Have `write` fill a new folder below `root`, then make it the newest version. Returns the folder.

    Fails if another run has published since this one began.
    """
    number, name = len(versions(spark, root)), uuid.uuid4().hex
    write(f"{root}/{name}")
    mark, files = _path(spark, f"{root}/_versions/{number:08d}")
    out = files.create(mark, False)
    out.write(bytearray(name.encode()))
    out.close()
    return f"{root}/{name}"
