"""Positions of sorted rows, and files of partitioned tables."""

from pathlib import Path
from loghours.plans.store import write_table


def test_a_small_partition_is_one_file_and_a_large_one_is_split(spark, tmp_path):
    rows = spark.range(0, 60_000, 1, 12).selectExpr("if(id % 100 < 3, 'm' || id % 3, 'hot') as month", "sha2(cast(id as string), 512) as note")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_table(rows, str(tmp_path / "t"), ["month"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = {d.name: len(list(d.glob("*.parquet"))) for d in Path(tmp_path / "t").glob("month=*")}
    assert [files[f"month=m{i}"] for i in range(3)] == [1, 1, 1] and files["month=hot"] > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 60_000
