"""What has to hold on a cluster: lean plans, size checks before broadcasts, hot groups and the shared folder."""

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    with_read_counter,
    make_line,
    create_lines_df,
)
from worthcast import execution
from worthcast.errors import SettingsError
from worthcast.operators.baskets import frequent_pairs
from worthcast.operators.cleaning import clean_lines
from worthcast.operators.revenue import cube_by_month_and_country
from worthcast.plans import baseline, customers, loyalty, sales, segmentation
from worthcast.session import SHARED_FOLDER_SETTING, shared_folder, task_memory_mb
from worthcast.storage.merges import insert_new, run_batch
from worthcast.storage.store import Store, Table, partition_by_hash


@pytest.fixture
def plan_of(capsys):
    def explain(rows) -> str:
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_and_column_choice_reach_the_scan(spark, small_dir, plan_of):
    plan = plan_of(loyalty.retention_rate(spark, small_dir))
    (pushed,), (columns,) = re.findall("PushedFilters: (.*)", plan), re.findall(
        "ReadSchema: (.*)", plan
    )
    rules = [
        "IsNotNull(customer_id)",
        "StartsWith(invoice_no,C)",
        "GreaterThan(quantity,0)",
        "LessThan(unit_price",
    ]
    assert all(rule in pushed for rule in rules)
    assert not re.search("description|stock_code|country", columns)


@pytest.mark.parametrize(
    "job",
    [
        baseline.holdout_split,
        customers.purchase_gap_features,
        loyalty.at_risk_customers,
        sales.invoice_totals,
        sales.match_cancellations,
        sales.product_pairs,
        sales.revenue_concentration,
        segmentation.quantile_segments,
    ],
)
def test_large_results_are_not_gathered_in_one_task_or_handed_to_python(
    spark, small_dir, plan_of, job
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython",
        plan_of(job(spark, small_dir)),
    )


def test_top_lists_are_cut_before_the_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(sales.top_customers_by_country(spark, small_dir)),
    )


def test_the_cube_counts_exactly_without_copying_invoices_into_its_totals(
    spark, plan_of
):
    places = [
        ("2023-01-10", "y"),
        ("2023-02-10", "x"),
        ("2023-02-11", " X"),
        ("2023-02-10", "y"),
    ]
    rows = [make_line(when=when, country=country) for when, country in places] + [
        make_line(2, "2023-02-10", country="y")
    ]
    cube = cube_by_month_and_country(clean_lines(create_lines_df(spark, rows)))
    copied = re.findall(r"\) Generate.*\nInput (.*)", plan_of(cube))
    assert copied and not re.search("customer_id|invoice_no", "".join(copied))
    assert sorted(
        cube.select(
            "invoice_month", "country", "line_count", "customers", "invoices"
        ).collect()
    ) == [
        ("2023-01", "ALL", 1, 1, 1),
        ("2023-01", "y", 1, 1, 1),
        ("2023-02", "ALL", 4, 2, 2),
        ("2023-02", "x", 2, 1, 1),
        ("2023-02", "y", 2, 2, 2),
        ("ALL", "ALL", 5, 2, 2),
        ("ALL", "x", 2, 1, 1),
        ("ALL", "y", 3, 2, 2),
    ]


def test_a_large_insert_is_not_sorted_by_the_task_that_read_it(
    spark, tmp_path, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, str(tmp_path))
    table = Table("notes", "id bigint, text string", ("id",))
    rows = session.range(600_000, numPartitions=1).selectExpr(
        "id % 550000 AS id", "string(id % 550000) AS text"
    )
    run_batch(
        store, lambda changes: insert_new(changes, table, rows.filter("id % 1000 = 0"))
    )
    with store.batch() as changes, mock.patch.object(
        changes, "append", wraps=changes.append
    ) as append:
        assert insert_new(changes, table, rows).count() == 549_450
    assert store.read(table).agg(F.count("*"), count_distinct("id")).first() == (
        550_000,
        550_000,
    )
    steps = re.findall(r"\(\d+\) (Exchange|Sort)\b", plan_of(append.call_args.args[1]))
    assert steps[:2] == ["Exchange", "Sort"]


def test_a_batch_too_large_to_broadcast_is_read_once_to_be_measured_and_once_to_be_inserted(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, str(tmp_path))
    table = Table("notes", "id bigint, text string", ("id",))
    rows = session.range(100).selectExpr("id % 60 AS id", "string(id % 60) AS text")
    run_batch(
        store, lambda changes: insert_new(changes, table, rows.filter("id % 10 = 0"))
    )
    batch, passes = with_read_counter(rows)
    run_batch(store, lambda changes: insert_new(changes, table, batch))
    assert passes.value == 2
    assert_same_rows(store.read(table), rows.distinct())


def test_a_small_batch_narrows_the_stored_rows_before_they_are_shuffled(
    spark, store, plan_of
):
    table = Table("notes", "id bigint, text string", ("id",))
    rows = spark.range(100).selectExpr("id", "'a' AS text")
    run_batch(store, lambda changes: insert_new(changes, table, rows))
    with store.batch() as changes, mock.patch.object(changes, "append") as append:
        insert_new(changes, table, rows.filter("id IN (0, 99)"))
    assert "BroadcastHashJoin LeftSemi" in plan_of(append.call_args.args[1])


@pytest.mark.parametrize(
    ("size", "is_dealt"), [(0, False), (2000, False), (2001, True)]
)
def test_an_insert_is_dealt_again_by_the_size_of_its_tasks_not_of_its_partitions(
    spark, store, monkeypatch, plan_of, size, is_dealt
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 500)
    table = Table("notes", "id bigint, text string", ("id",), partition_by_hash("id"))
    first, rows = (
        spark.range(end, numPartitions=4).selectExpr("id", "'a' AS text")
        for end in (1, size)
    )
    run_batch(store, lambda changes: insert_new(changes, table, first))
    with store.batch() as changes, mock.patch.object(changes, "append") as append:
        insert_new(changes, table, rows)
    assert ("REPARTITION_BY_NUM" in plan_of(append.call_args.args[1])) == is_dealt


@pytest.mark.parametrize(
    "key", ["id", "if(id % 4 = 0, 0, id)", "if(id % 4 = 0, NULL, id)"]
)
def test_portions_stay_small_even_if_a_quarter_of_the_rows_share_a_key(
    spark, monkeypatch, key
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 500)
    rows = spark.range(16_000, numPartitions=8).selectExpr(f"{key} AS key")
    portions = execution.split_large_partitions(rows, ["key"])
    assert (
        max(
            size for _, size in portions.groupBy(spark_partition_id()).count().collect()
        )
        < 1500
    )
    assert_same_rows(portions, rows)


@pytest.mark.parametrize("size", [0, 2000])
def test_tasks_that_are_small_enough_are_not_dealt_again(spark, monkeypatch, size):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 500)
    rows = spark.range(size, numPartitions=4)
    assert execution.split_large_partitions(rows, ["id"]) is rows


@pytest.mark.parametrize("job", [sales.match_cancellations, sales.cross_sell_offers])
def test_results_hold_when_nothing_is_small_enough_to_broadcast(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 0)
    assert_matches_sql(job(spark, awkward_dir), job.__name__, awkward_dir)


def test_text_counts_towards_the_size_of_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 100)
    short, long = (
        execution.create_local_df(spark, [("x" * size,)], "code string")
        for size in (10, 100)
    )
    assert (execution.fits_broadcast(short), execution.fits_broadcast(long)) == (
        True,
        False,
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pairs_stay_exact_when_large_baskets_are_sliced(spark, min_baskets):
    chance = random.Random(6)
    baskets = [
        chance.sample([f"{code:02}" for code in range(70)], size)
        for size in [70, 60, 45, 30, 9, *[3] * 40]
    ]
    rows = [
        make_line(invoice=str(number), code=code)
        for number, codes in enumerate(baskets)
        for code in codes + codes[:1]
    ]
    together = Counter(
        pair for codes in baskets for pair in combinations(sorted(codes), 2)
    )
    alone = Counter(code for codes in baskets for code in codes)
    expected = [
        (a, b, count, alone[a], alone[b], count * len(baskets) / (alone[a] * alone[b]))
        for (a, b), count in together.items()
        if count >= min_baskets
    ]
    assert_same_rows(
        frequent_pairs(
            clean_lines(create_lines_df(spark, rows)), min_baskets, slice_size=8
        ),
        expected,
    )


@pytest.mark.parametrize("job", [baseline.holdout_split, sales.revenue_concentration])
def test_ranks_hold_when_all_shuffle_files_are_lost_between_steps(
    spark, small_dir, monkeypatch, job
):
    shuffles = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    frame_type = type(spark.range(0))
    executor = spark.conf.get("spark.executor.id")

    def collect_after_a_loss(rows, collect=frame_type.collect):
        shuffles.removeOutputsOnExecutor(executor)
        return collect(rows)

    monkeypatch.setattr(frame_type, "collect", collect_after_a_loss)
    assert_matches_sql(job(spark, small_dir), job.__name__, small_dir)


def test_intermediate_results_go_to_the_folder_that_the_session_names(spark):
    folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    before = set(folder.glob("*/rdd-*"))
    stored = execution.materialize(spark.range(3))
    assert set(folder.glob("*/rdd-*")) - before
    assert stored.count() == 3


@pytest.mark.parametrize(
    ("master", "options", "megabytes"),
    [
        ("local[8]", {}, 128),
        ("local[8]", {"spark.driver.memory": "32G"}, 4096),
        (
            "yarn",
            {
                "spark.driver.memory": "32g",
                "spark.executor.memory": "6000mb",
                "spark.executor.cores": "4",
            },
            1500,
        ),
    ],
)
def test_the_memory_of_a_task_follows_the_session(master, options, megabytes):
    session = mock.Mock(
        conf=options, sparkContext=mock.Mock(master=master, defaultParallelism=8)
    )
    assert task_memory_mb(session) == megabytes


def test_a_cluster_without_a_shared_folder_is_refused():
    cluster = mock.Mock(
        conf={}, sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(SettingsError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster)
