"""Make this library importable in Spark's Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import aeroloom


def share_library(spark: SparkSession) -> None:
    """Send the package to all executors, once per Spark application.

    Functions that run in Python workers refer to the package's modules. A
    notebook or a script needn't be started from the folder that holds it, or
    with ``--py-files``, for the workers to find them.
    """
    context = spark.sparkContext
    name = f"aeroloom-{context.applicationId}.zip"
    if any(str(path).endswith(name) for path in context.listFiles):
        return
    root = Path(aeroloom.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="aeroloom-library-"), name)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as packed:
        for path in sorted(root.rglob("*.py")):
            packed.write(path, path.relative_to(root.parent))
    context.addPyFile(archive)
