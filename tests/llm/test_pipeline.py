"""Test the pipeline end to end on a corpus with a synthetic test case for each stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    row_multiset,
    create_documents_df,
    replace_random_words,
    reference_token_ids,
    random_text,
)
from tests.support import write_part
from worthcast.storage.sinks import publish_table, read_published

# The insult is made up for the test.
TOXIC_SUFFIX = " grumblefool" * 4
PASSAGE = random_text(50, 60)
LABELLED_ROWS = [
    (1000 + seed, random_text(1000 + seed, 40) + TOXIC_SUFFIX * (seed % 3 == 0))
    for seed in range(60)
]
PLANTED_ROWS = [
    (1, random_text(1, 300) + TOXIC_SUFFIX * 3),
    (2, random_text(1, 300)),
    (3, replace_random_words(random_text(1, 300), 1, 2)),
    (4, f"{random_text(4, 100)} {PASSAGE}"),
    (5, f"{PASSAGE} {random_text(5, 100)}"),
    (6, PASSAGE),
    (7, f"{random_text(7, 100)} {random_text(99, 20)}"),
    (8, f"{random_text(8, 500)} {random_text(99, 20)}"),
]


def write_tables(spark, data_dir, rows) -> str:
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(TOXIC_SUFFIX in text)) for doc_id, text in LABELLED_ROWS]
    write_part(data_dir, "labels", labels, "doc_id bigint, toxic int")
    write_part(data_dir, "benchmark", [(0, random_text(99, 20))], BENCHMARK_SCHEMA)
    return str(data_dir)


def test_each_stage_removes_expected_content_from_previous_output(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, PLANTED_ROWS + LABELLED_ROWS + EDGE_CASE_ROWS
    )
    docs, affected_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.schema == input_df.schema
        affected_ids[name] = Counter(
            row[0] for row in (row_multiset(input_df) - row_multiset(docs)).elements()
        )
    assert affected_ids == {
        "toxicity": Counter([1, *range(1000, 1060, 3)]),
        "near_duplicates": Counter([3, 9008, 9008, None, 2**63 - 1]),
        "repeated_passages": Counter([5, 6]),
        "decontamination": Counter([7]),
    }
    assert tuple(docs.filter("doc_id = 5").select("text", "n_chars").first()) == (
        random_text(5, 100),
        len(random_text(5, 100)),
    )
    doc_ids, texts = zip(*docs.select("doc_id", "text").collect(), strict=True)
    expected = Counter(zip(doc_ids, reference_token_ids(texts), strict=True))
    assert (
        row_multiset(encode(spark, docs, data_dir), "doc_id", "token_ids") == expected
    )


def test_empty_corpus_returns_output_columns_and_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert (result.columns, result.collect()) == (
        ["doc_id", "n_tokens", "token_ids", "decoded"],
        [],
    )


def test_resumes_from_previous_stage_output(spark, tmp_path, capsys):
    data_dir = write_tables(spark, tmp_path, [])
    output_dir = str(tmp_path / "out")
    publish_table(
        create_documents_df(spark, PLANTED_ROWS[-2:]), f"{output_dir}/repeated_passages"
    )
    assert (
        corpus_pipeline.main(
            [
                "--input",
                data_dir,
                "--output",
                output_dir,
                "--from-stage",
                "decontamination",
            ],
            spark,
        )
        == 0
    )
    assert capsys.readouterr().out == "decontamination: 1 documents\nbpe: 1 documents\n"
    encoded_df = read_published(spark, f"{output_dir}/bpe")
    assert row_multiset(encoded_df, "doc_id", "token_ids") == Counter(
        [(8, *reference_token_ids([PLANTED_ROWS[-1][1]]))]
    )


def test_resume_reports_error_when_previous_stage_output_is_missing(
    spark, tmp_path, capsys
):
    argv = [
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
        "--from-stage",
        "bpe",
    ]
    assert corpus_pipeline.main(argv, spark) == 1
    assert "no complete table" in capsys.readouterr().err
