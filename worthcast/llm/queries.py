"""Queries that run each corpus operator with its standard settings on a data directory and report per-document results.

Large outputs such as texts and id lists are reported as digests, which is sufficient for comparing two runs.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from worthcast.llm.bpe import encode_documents
from worthcast.llm.decontamination import mark_contamination
from worthcast.llm.language_model import score_leave_one_out
from worthcast.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from worthcast.llm.quality import evaluate_quality
from worthcast.llm.records import read_records, write_records
from worthcast.llm.sharding import write_shards
from worthcast.llm.substrings import remove_repeated_passages
from worthcast.llm.token_counts import count_tokens, length_histogram
from worthcast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from worthcast.session import new_scratch_path
from worthcast.sources.tables import read_table, table_path
from worthcast.storage import files

END_ID = 1
SHARDS = range(64)

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_TABLE_BYTES = range(2**20, 256 * 2**20)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MB, unless a limit is already configured.

    With Spark's 64 MB default, each task would hold several buffers of that size at once, all off-heap.
    """
    spark.conf.set(_ARROW_BATCH_SETTING, spark.conf.get(_ARROW_BATCH_SETTING, "8m"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``limit_arrow_batch_size`` to the session and read the ``documents`` table.

    A small table with fewer files than cores is repartitioned, since text processing costs far more than the scan.
    """
    limit_arrow_batch_size(spark)
    documents = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.get_folder_size(spark, table_path(data_dir, "documents"))
        in _SMALL_TABLE_BYTES
    )
    return (
        documents.repartition(cores)
        if is_small and len(documents.inputFiles()) < cores
        else documents
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity classifier on the ``labels`` table, excluding the holdout set."""
    return train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through binary records and return each one's token offset, length and checksum."""
    folder = new_scratch_path(spark)
    write_records(read_documents(spark, data_dir), folder, END_ID)
    records_df = read_records(spark, folder, packed=True)
    return records_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using three-word shingles and a 0.85 similarity threshold."""
    marked_df = mark_near_duplicates(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a digest of the remaining words."""
    deduped_df = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), window=50
    )
    text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(text, 256).alias("kept_sha256"),
        "longest_repeat",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards and return each document's slot and shard."""
    sharded_df = write_shards(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark), SHARDS
    )
    return sharded_df.select("doc_id", "slot", "shard")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the ``benchmark`` table and a digest of the matching item ids."""
    marked_df = mark_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return marked_df.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_documents(spark, data_dir)
    scored_df = score_toxicity(
        documents, fit_toxicity_model(spark, documents, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token lengths, with totals, fractions and truncated totals at each length."""
    return length_histogram(count_tokens(read_documents(spark, data_dir)))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a word trigram model built from all other documents."""
    return score_leave_one_out(read_documents(spark, data_dir), order=3)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    decoded_df = encode_documents(
        read_documents(spark, data_dir), packed=True, and_decode=True
    )
    return decoded_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def sql_statement(name: str) -> str:
    """Load the DuckDB query equivalent to the function ``name``. It expects views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
