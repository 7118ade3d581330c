"""Distribute this package to executors for jobs that run Python code in their tasks."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from wordprior.sources.files import MetadataFolder
from wordprior.workspace import new_scratch_path

_ARCHIVE_NAME = "wordprior-tasks.zip"
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to executors, unless already shipped (e.g. by ``--py-files``)."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        folder = new_scratch_path(spark, "code")
        MetadataFolder(spark, folder).create(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder}/{_ARCHIVE_NAME}")
