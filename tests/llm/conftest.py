import pytest


@pytest.fixture()
def stored_rows(spark, tmp_path):
    """Writes rows to files, in several parts, and reads them back."""
    def make(rows, schema, parts=3):
        path = str(tmp_path / f"table-{len(list(tmp_path.iterdir()))}")
        spark.createDataFrame(rows, schema).repartition(parts).write.parquet(path)
        return spark.read.parquet(path)
    return make
