"""Tests for exporting large reports to CSV."""

from pathlib import Path

import pandas as pd


def test_export_preserves_rows_and_compresses_only_large_outputs(spark, warehouse):
    df = spark.range(40_000).selectExpr(
        "id", "md5(string(id)) AS digest", "repeat('a \"b\", c\\n', 20) AS text"
    )
    stored_df = warehouse.replace("notes", df)
    parts = sorted(Path(warehouse.export_csv("all", stored_df)).glob("part-*"))
    assert parts and all(part.name.endswith(".csv.gz") for part in parts)
    assert pd.concat(map(pd.read_csv, parts)).sort_values("id").values.tolist() == list(
        map(list, df.collect())
    )
    assert [
        part.suffix
        for part in Path(warehouse.export_csv("few", stored_df.limit(5))).glob("part-*")
    ] == [".csv"]
