"""Quarantine sink: the runs a load rejected and the rules their files broke."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_rejected(violations: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write ``violations`` (run, file_path, file_name, rule, bad_features) and the rejected run list.

    Landed files are never moved or deleted: the quarantine only names them.
    """
    violations.select("run", "file_path", "file_name", "rule", "bad_features") \
        .write.mode(mode).parquet(os.path.join(folder, "violations"))
    (violations.groupBy("run").agg(F.count_distinct("file_path").alias("n_bad_files"))
     .write.mode(mode).parquet(os.path.join(folder, "rejected_runs")))
