"""Remove toxic text, near duplicates, repeated passages and benchmark contamination from a corpus, then tokenize it.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns. Rows with null, empty or blank text pass
through every stage and produce no tokens; empty input produces empty output.
"""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from worthcast.errors import SettingsError, WorthcastError
from worthcast.llm.bpe import encode_documents
from worthcast.llm.decontamination import drop_contaminated
from worthcast.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from worthcast.llm.queries import (
    limit_arrow_batch_size,
    read_documents,
    fit_toxicity_model,
)
from worthcast.llm.substrings import remove_repeated_passages
from worthcast.llm.toxicity import drop_toxic
from worthcast.session import build_session, new_scratch_path
from worthcast.sources.tables import read_table
from worthcast.storage.sinks import publish_table, read_published


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs, fit_toxicity_model(spark, read_documents(spark, sf_dir), sf_dir)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("given")
    )
    deduped_df = remove_repeated_passages(nested_df, window=50, measure_longest=False)
    is_modified = col("n_removed") > 0
    row = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, length).otherwise(col("given.n_chars"))
        )
    return (
        deduped_df.filter(~is_modified | (col("n_removed") < col("n_words")))
        .select(row.alias("given"))
        .select("given.*")
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and decoded text."""
    return encode_documents(docs, and_decode=True).select(
        "doc_id", "n_tokens", "token_ids", "decoded"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("bpe", as_token_ids),
]
STAGE_NAMES = [name for name, _ in STAGES]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output in the shared scratch directory."""
    return run_stages(spark, sf_dir, new_scratch_path(spark))[STAGE_NAMES[-1]]


def run_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    from_stage: str = STAGE_NAMES[0],
) -> dict[str, DataFrame]:
    """Run ``from_stage`` and all later stages, and return each output as published under ``output_dir/<stage>``.

    Outputs are published atomically and never overwrite existing data. To resume an interrupted run, or when only the
    benchmark has changed, pass a later ``from_stage``: it reads the latest complete output of the preceding stage.
    """
    if from_stage not in STAGE_NAMES:
        raise SettingsError(f"the stages are {', '.join(STAGE_NAMES)}")
    limit_arrow_batch_size(spark)
    if skipped_stages := STAGE_NAMES[: STAGE_NAMES.index(from_stage)]:
        docs = read_published(spark, f"{output_dir}/{skipped_stages[-1]}")
    else:
        docs = read_documents(spark, data_dir)
    results = {}
    for name, stage in STAGES[len(skipped_stages) :]:
        docs = results[name] = publish_table(
            stage(spark, docs, data_dir), f"{output_dir}/{name}"
        )
    return results


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the pipeline from the command line, print each stage's output row count, and return the exit status."""
    parser = argparse.ArgumentParser(
        description="Clean a text corpus and encode it as token ids."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets a subfolder per stage"
    )
    parser.add_argument(
        "--from-stage",
        choices=STAGE_NAMES,
        default=STAGE_NAMES[0],
        help="reuse the stages before it",
    )
    args = parser.parse_args(argv)
    try:
        results = run_stages(
            spark or build_session(), args.input, args.output, args.from_stage
        )
    except (WorthcastError, AnalysisException) as error:
        print(f"corpus_pipeline: {error}", file=sys.stderr)
        return 1
    for name, stage_df in results.items():
        print(f"{name}: {stage_df.count()} documents")
    return 0


if __name__ == "__main__":
    sys.exit(main())
