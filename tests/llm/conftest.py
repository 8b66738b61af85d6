import pytest
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def frame(spark):
    """Builds a small DataFrame in several partitions."""
    def build(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, StructType.fromDDL(schema)).repartition(3)
    return build
