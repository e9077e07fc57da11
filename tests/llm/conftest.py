import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

# A passage of 60 words, made up for these tests.
PASSAGE = " ".join(f"word{k}" for k in range(60))


@pytest.fixture(scope="session")
def documents_of(spark):
    """Documents with an extra column whose name results also use."""
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("kept", StringType())])

    def made(rows):
        return spark.createDataFrame([(i, t, "extra") for i, t in rows], schema)

    return made


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: copies, overlaps, nulls, an empty and a long text, repeated rows and ids."""
    long = " ".join(f"{k * 7919 % 1000:03d}" for k in range(30_000))
    return [
        (5, PASSAGE), (3, f"before {PASSAGE} after"), (9, f"{PASSAGE}\n{PASSAGE}"), (2, None), (4, ""), (None, PASSAGE),
        (3, f"before {PASSAGE} after"), (7, long), (8, long[:5000] + " é ü " + long[4000:9000]), (1, "short"), (6, "short"),
    ]
