"""Prepare a text corpus for training: language, quality, duplicates, benchmark overlap, encoding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.contamination import benchmark_overlap, is_contaminated
from reviewlens.llm.jobs import PIECE_MODEL, table, vocabulary_file
from reviewlens.llm.language import fit_languages, identify_language
from reviewlens.llm.outliers import quality_verdicts
from reviewlens.llm.pieces import encode_pieces, read_model
from reviewlens.llm.simhash import near_duplicate_groups
from reviewlens.session import work_folder


def unused_name(docs: DataFrame, name: str) -> str:
    """A name longer than those of all columns, so that none has it."""
    return "_" * (1 + max(map(len, docs.columns))) + name


def keep_judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: Column) -> DataFrame:
    """Keep the rows with this verdict; `judge` adds the columns it reads, and may replace only those.

    Columns that the operator doesn't read get other names meanwhile, since it replaces columns
    named like its results.
    """
    aside = {c: unused_name(docs, str(i)) for i, c in enumerate(docs.columns) if c not in ("text", "lang")}
    kept = judge(docs.withColumnsRenamed(aside)).where(verdict)
    return kept.select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that no language's model explains, those with null, empty or letterless texts too."""
    model = fit_languages(docs)
    return keep_judged(docs, lambda d: identify_language(d, model), F.col("lang_accepted"))


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """Add a key: the id and a hash of all values, which name a row even if its id is null or repeated."""
    values = []
    for field in docs.schema:
        value = F.col(f"`{field.name}`")
        # Maps can't be hashed, but their text can.
        values += [value.isNull(), F.to_json(F.struct(value)) if "map<" in field.dataType.simpleString() else value]
    return docs.withColumn(key, F.struct("doc_id", F.xxhash64(*values).alias("hash")))


def columns_of(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers of their language and source.

    Equal rows share their verdict.
    """
    key = unused_name(docs, "row")
    keyed = with_row_key(docs, key)
    kept = quality_verdicts(keyed, key).where("kept").select(key).distinct()
    return keyed.join(kept, key, "left_semi").select(*columns_of(docs))


def keep_one_of_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the first by id (null before all), then by hash.

    If that row itself is repeated, one copy stays.
    """
    key = unused_name(docs, "row")
    keyed = with_row_key(docs, key)
    firsts = near_duplicate_groups(keyed, key).where(F.col(key) == F.col("component_id")).groupBy(key).agg(F.count("*").alias("copies"))
    single = keyed.join(firsts.where("copies = 1"), key, "left_semi")
    repeated = keyed.join(firsts.where("copies > 1"), key, "left_semi").dropDuplicates([key])
    return single.unionByName(repeated).select(*columns_of(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with benchmark passages; null and empty texts have none."""
    benchmark = table(spark, tables_dir, "benchmark")
    return keep_judged(docs, lambda d: benchmark_overlap(d, benchmark), ~is_contaminated(F.col("n_words"), F.col("n_hit")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents that are left; null and empty texts have no pieces."""
    return encode_pieces(docs, read_model(vocabulary_file(PIECE_MODEL)), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_duplicates),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each stage's result is written and read again by the next."""
    docs = table(spark, tables_dir, "documents")
    folder = work_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
