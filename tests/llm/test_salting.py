"""Compare salted joins with unsalted joins, with auto-broadcast and adaptive query execution disabled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortvalue.llm import components, salting, simhash, warc
from cohortvalue.llm.decontamination import Benchmark, LeakSettings
from cohortvalue.llm.secret_scan import BlobLedger
from cohortvalue.sources.workspace import stage_table
from tests.compare import get_physical_plan
from tests.llm.samples import sorted_rows, generate_text

NUM_ROWS = 6000


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    return session


@pytest.fixture
def docs(session):
    """Return a skewed corpus in which every third document is the same fake hexadecimal secret."""
    text = F.md5(F.expr("string(if(id % 3 = 0, 0, id))"))
    return session.range(0, NUM_ROWS, 1, 4).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )


def max_partition_fraction(df):
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        / NUM_ROWS
    )


@pytest.mark.parametrize("how, hot", [("left", 7), ("inner", 7), ("left", None)])
def test_salted_join_reduces_skew_and_matches_unsalted_join(session, how, hot):
    join_key = F.when(F.col("id") % 3 == 0, F.lit(hot)).otherwise(F.col("id"))
    skewed_df = stage_table(
        session.range(NUM_ROWS).select(
            join_key.alias("key"), F.lit(None).cast("int").alias("salt")
        ),
        "rows",
    )
    lookup_df = session.range(1, NUM_ROWS, 2).selectExpr(
        "id AS key", "nullif(id % 5, 0) AS value"
    )
    salted_df = salting.salted_join(skewed_df, lookup_df, "key", how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns and sorted_rows(
        salted_df
    ) == sorted_rows(unsalted_df)
    assert (
        max_partition_fraction(salted_df) < 1 / 5
        and max_partition_fraction(unsalted_df) > 1 / 3
    )


@pytest.mark.parametrize("size", [0, 500])
def test_salted_join_does_not_replicate_rows_without_hot_keys(session, size):
    joined_df = salting.salted_join(
        stage_table(session.range(size), "rows"), session.range(9), "id"
    )
    assert "Generate" not in get_physical_plan(joined_df) and joined_df.count() == size


def test_secret_scan_spreads_duplicate_blobs_across_partitions(docs, tmp_path):
    findings_df = BlobLedger(docs.sparkSession, str(tmp_path)).scan(docs)
    assert (
        findings_df.filter("size(spans) = 1").count() == NUM_ROWS
        and max_partition_fraction(findings_df) < 1 / 5
    )


def test_simhash_spreads_duplicate_texts_across_partitions(docs):
    components_df = simhash.find_near_duplicates(docs)
    assert dict(components_df.select("doc_id", "component_id").collect()) == {
        doc_id: doc_id * (doc_id % 3 > 0) for doc_id in range(NUM_ROWS)
    }
    assert max_partition_fraction(components_df) < 1 / 5


def test_salted_duplicate_pages_refer_to_highest_page_id(docs, tmp_path):
    warc.write_archive(
        docs.selectExpr("doc_id AS page_id", "'' AS url", "repeat(text, 40) AS html"),
        str(tmp_path),
    )
    records_df = warc.read_archive(docs.sparkSession, str(tmp_path))
    assert dict(records_df.groupBy("refers_to").count().collect()) == {
        NUM_ROWS - 3: NUM_ROWS // 3 - 1,
        None: 2 * NUM_ROWS // 3 + 1,
    }


@pytest.mark.parametrize("end, other", [("node", "neighbour"), ("neighbour", "node")])
def test_contraction_spreads_hub_edges_across_partitions(session, end, other):
    edges_df = stage_table(
        session.range(NUM_ROWS).selectExpr(f"-1L AS {end}", f"id AS {other}"), "links"
    )
    relabelled_df = components._Contraction.of(edges_df, NUM_ROWS).follow(edges_df, end)
    assert [count for _, count in relabelled_df.groupBy(end).count().collect()] == [
        NUM_ROWS
    ]
    assert max_partition_fraction(relabelled_df) < 1 / 5


def test_salting_hub_nodes_preserves_connected_components(session):
    edges_df = session.range(600).selectExpr("id AS node", "-1 - id % 3 AS neighbour")
    roots_df = components.connected_components(
        edges_df.union(edges_df).union(session.sql("SELECT 0L, 1L"))
    )
    groups = sorted(
        sorted(nodes)
        for _, nodes in roots_df.groupBy("root").agg(F.collect_list("node")).collect()
    )
    assert groups == [
        [-3, *range(2, 600, 3)],
        [-2, -1, *(node for node in range(600) if node % 3 < 2)],
    ]


def test_multi_index_leak_search_spreads_duplicates_across_partitions(docs):
    texts = [generate_text(seed, 30) for seed in range(2)]
    items_df = docs.sparkSession.range(1).select(
        F.posexplode(F.lit(texts)).alias("item_id", "text")
    )
    benchmark = Benchmark(
        items_df, settings=LeakSettings(index_bytes=len("".join(texts)))
    )
    leaks_df = benchmark.find_leaks(
        docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, texts[1]))
    )
    expected = {doc_id: [] if doc_id % 3 else [1] for doc_id in range(NUM_ROWS)}
    leak_rows = leaks_df.select(
        "doc_id", "leaks.item_id", F.spark_partition_id()
    ).collect()
    assert {doc_id: item_ids for doc_id, item_ids, _ in leak_rows} == expected
    assert (
        max(Counter(partition_id for _, _, partition_id in leak_rows).values())
        < NUM_ROWS / 5
    )
