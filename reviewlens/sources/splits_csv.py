"""Train and test splits as UTF-8 CSV folders with a header line.

Fields holding a quote, separator or line break are quoted with inner quotes
doubled, empty strings are written as "" and nulls as nothing, and white space is never
trimmed, so texts holding commas, quotes, tabs, newlines or non-ASCII
characters read back unchanged (the reader parses quoted fields across lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_SCHEMA = "id bigint, text string, sentiment int, cleaned_text string"
COLUMNS = ["id", "text", "sentiment", "cleaned_text"]

# Unquoted empty fields are nulls and quoted empty fields are empty strings;
# the reader's null token is a string no text holds, so the two stay apart.
_NEVER_A_VALUE = "\u0000null\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_split_csv(df: DataFrame, train_path: str, test_path: str) -> None:
    """Write rows with a ``split`` column as two CSV folders (train, test)."""
    for side, path in (("train", train_path), ("test", test_path)):
        (
            df.filter(F.col("split") == side)
            .select(*COLUMNS)
            .write.options(**_CSV_OPTIONS)
            .option("nullValue", "")
            .option("emptyValue", '""')
            .csv(path)
        )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_split_csv(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Read both folders back: (id, text, sentiment, cleaned_text, split); fails naming a missing folder."""
    for side, path in (("train", train_path), ("test", test_path)):
        if not _exists(spark, path):
            raise FileNotFoundError(f"{side} split folder is missing: {path}")
    parts = []
    for side, path in (("train", train_path), ("test", test_path)):
        df = (
            spark.read.options(**_CSV_OPTIONS)
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .option("nullValue", _NEVER_A_VALUE)
            .option("emptyValue", "")
            .schema(SPLIT_SCHEMA)
            .csv(path)
        )
        parts.append(df.withColumn("split", F.lit(side)))
    return parts[0].unionByName(parts[1])
