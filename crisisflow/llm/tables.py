"""Reading corpus tables, and making this package known to the executors."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

import crisisflow
from crisisflow.sources.tables import table_path

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, once per application, so they need no copy of it installed."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(crisisflow.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="crisisflow-"), "crisisflow_package")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped.add(context.applicationId)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table `name` of a data folder, for operators that run this package's code in tasks."""
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))
