"""Distribute this package to executors for jobs that run Python code in tasks."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from gatecast.sources.files import Location
from gatecast.sources.scratch import scratch_path


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it without having it installed."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # Running from an archive passed to spark-submit, which the executors already have.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    archive_location = Location(
        spark, f"{scratch_path(spark, 'code')}/gatecast-{uuid4().hex}.zip"
    )
    archive_location.create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(archive_location.uri())
