"""The corpus operators applied to a folder of tables; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.byte_pairs import decode_ids, encode_texts
from reviewlens.llm.contamination import benchmark_overlap, is_contaminated
from reviewlens.llm.host_trust import Rule, judge_pages
from reviewlens.llm.language import fit_languages, identify_language
from reviewlens.llm.lexical_search import search
from reviewlens.llm.outliers import quality_verdicts
from reviewlens.llm.phrases import top_phrases
from reviewlens.llm.pieces import encode_pieces, read_model
from reviewlens.llm.ratings import fit_rated, grade_documents
from reviewlens.llm.shards import shard_documents
from reviewlens.llm.simhash import near_duplicate_groups
from reviewlens.llm.token_spans import count_section_tokens, read_ranks

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
#: Grades of the labels: toxic, poor, good.
GRADE = "case when toxic = 1 then 0 when quality = 0 then 1 when quality = 1 then 2 end"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is probably good (`kept`)."""
    docs = table(spark, tables_dir, "documents")
    ratings = table(spark, tables_dir, "labels").select("doc_id", F.expr(GRADE).alias("grade"))
    graded = grade_documents(docs, fit_rated(docs, ratings, 3), wanted_grade=2, keep=["doc_id"])
    return graded.withColumn("kept", F.col("tail_probability") >= 0.5)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document inside benchmark passages, and which benchmark items they come from."""
    found = benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, then by what its host's links say."""
    return judge_pages(table(spark, tables_dir, "pages"), URL_RULES)


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from models fitted on the three quarters not held out."""
    docs = table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = identify_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "cross_entropy", "lang_accepted")


def line_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines, encoding whole documents once."""
    return count_section_tokens(table(spark, tables_dir, "documents"), read_ranks(vocabulary_file(BYTE_RANKS, tokenizer_dir)), keep=["doc_id"])


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    return encode_pieces(table(spark, tables_dir, "documents"), read_model(vocabulary_file(PIECE_MODEL, tokenizer_dir)), keep=["doc_id"])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id of its near-duplicate group."""
    found = near_duplicate_groups(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_verdicts(table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes and equal texts together."""
    placed = shard_documents(table(spark, tables_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def byte_pair_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = read_ranks(vocabulary_file(MULTILINGUAL_RANKS, tokenizer_dir))
    decoded = decode_ids(encode_texts(table(spark, tables_dir, "documents"), ranks, keep=["doc_id"]), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words go together most."""
    return top_phrases(table(spark, tables_dir, "documents"))
