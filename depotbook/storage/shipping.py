"""Distribute the library to executors that do not have it installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import SparkSession

from depotbook.storage.files import ScratchFolder
from depotbook.storage.scratch import shared_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_to = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to executors via shared storage, once per application.

    Does nothing if the library was loaded from an archive, which means it was already distributed
    with ``--py-files``.
    """
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_to or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in sorted(_PACKAGE.rglob("*.py")):
                arcname = source_file.relative_to(_PACKAGE.parent).as_posix()
                archive.writestr(arcname, source_file.read_bytes())
        zip_location = (
            ScratchFolder(shared_folder(spark)) / f"{_PACKAGE.name}-{uuid4().hex}.zip"
        )
        zip_location.create_bytes(buffer.getvalue())
        sc.addPyFile(zip_location.qualified)
        _shipped_to.add(sc)
