"""Printing whole results, one part after another."""

from __future__ import annotations

from pyspark.sql import functions as F
from forumlens.streaming import jobs


def test_console_stream_prints_the_result_in_parts(spark, tmp_path, capsys):
    spark.range(40).write.parquet(str(tmp_path / "in"))
    counts = (spark.readStream.schema("id long").parquet(str(tmp_path / "in"))
              .groupBy((F.col("id") % 7).alias("rest")).count())
    jobs.drain(jobs.console_sink(counts, str(tmp_path / "checkpoint"), trigger=jobs.DRAIN_TRIGGER))
    printed = capsys.readouterr().out.splitlines()
    assert printed == ["Batch: 0", "rest|count"] + [f"{r}|{6 if r < 5 else 5}" for r in range(7)]
