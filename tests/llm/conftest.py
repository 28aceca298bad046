import pytest
from pyspark.sql import functions as F

from tests.conftest import spark, small


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls in every column, empty and very long texts, repeated rows and ids, and a column named like a helper's."""
    long = " ".join(f"word{k % 977}x{k}" for k in range(60_000))
    passage = " ".join(f"shared{k}" for k in range(70))
    rows = [(1, "one two three four five six", "en", "a", 27, 1), (1, "one two three four five six", "en", "a", 27, 1),
            (2, "", "en", "a", 0, 2), (3, None, None, None, None, None), (None, "no id at all here", "en", None, 17, 3),
            (4, long, "en", "b", len(long), 4), (5, f"start of five {passage} end of five", "en", "b", 1, 5),
            (6, f"six begins {passage} and ends", "en", "c", 1, 6), (7, " \t\n ", "en", "c", 4, 7), (8, "É漢字 ß", "de", "c", 6, 8)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, count long").withColumn(
        "row", F.col("doc_id"))
