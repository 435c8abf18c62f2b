"""Boosted trees on made-up rows with a known relation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridspill.sources.store import TableStore
from gridspill.streaming.ingest import _upsert_sink


def test_streams_write_few_files_per_day(spark, tmp_path):
    tables = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 72, 1, 16).select(F.timestamp_seconds(F.col("id") * 3600).alias("timestamp"))
    for batch in range(2):
        _upsert_sink(tables, "hours", ["timestamp"])(rows, batch)
        assert tables.count("hours") == 72
        assert len(list(tmp_path.glob("hours/day=*/*.parquet"))) == 3
