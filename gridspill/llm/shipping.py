"""Make this package importable in the Python workers of every executor."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]


@cache
def _ship(application_id: str) -> None:
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='gridspill-code-')}/{PACKAGE.name}", "zip",
                                  PACKAGE.parent, PACKAGE.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def ship_code(spark: SparkSession) -> None:
    """Send the package to the executors, once per application.

    Operators with Python code call this, so a notebook or a script started
    outside the package's folder needs no ``--py-files``.
    """
    _ship(spark.sparkContext.applicationId)
