import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barspark.sources.schemas import CAPTURES, SCHEMAS, TICKS
from barspark.plans import jobs
from barspark.sources.tables import read_table
from tests.conftest import rows_equal


def _split_files(spark, df, folder, parts):
    # Stand-in arrival: the table cut into ``parts`` files in row order.
    pdf = df.toPandas()
    os.makedirs(folder, exist_ok=True)
    size = -(-len(pdf) // parts)
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(parts)]


def test_schemas_are_declared():
    assert TICKS["ts"].dataType.typeName() == "timestamp_ntz"
    assert CAPTURES["chunk"].dataType.typeName() == "string"
    assert F is not None


_KEYS = {"capture_idle_timeouts": ["capture_id"],
         "live_history": ["request_id", "datetime"],
         "stream_bars": ["symbol", "datetime"],
         "stream_captures": ["capture_id", "pos"],
         "stream_contract_bars": ["symbol", "datetime"],
         "stream_ingest_ticks": ["seq"],
         "stream_late_tick_counts": ["symbol", "trade_date"],
         "stream_latest_quotes": ["symbol"]}


@pytest.mark.parametrize("name", sorted(_KEYS))
def test_streamed_tables_may_be_folders_of_files(spark, small_dir, tmp_path, name):
    for folder in ("single", "several"):
        os.makedirs(f"{tmp_path}/{folder}")
    for table in SCHEMAS:
        rows = read_table(spark, small_dir, table)
        if "received_at" in rows.columns:
            rows = rows.where("received_at >= timestamp_ntz'2024-12-01'")
        pq.write_table(rows.toArrow(), f"{tmp_path}/single/{table}.parquet")
        rows.repartition(2).write.parquet(f"{tmp_path}/several/{table}.parquet")
    want = getattr(jobs, name)(spark, f"{tmp_path}/single").toPandas()
    assert len(want) or name == "capture_idle_timeouts"
    rows_equal(getattr(jobs, name)(spark, f"{tmp_path}/several").toPandas(), want, _KEYS[name])
