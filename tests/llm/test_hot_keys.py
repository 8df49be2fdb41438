"""Tests that joins split skewed partitions when a third of the rows share one text and broadcast joins are disabled."""

import pytest
from pyspark.sql import functions as F

from cohortvalue.llm import simhash, warc
from cohortvalue.llm.components import connected_components
from cohortvalue.llm.secret_scan import BlobLedger
from tests.compare import executed_plans

# Spark's AQE skew join thresholds, scaled down to the size of the test data.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "30",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture(scope="module")
def docs(spark):
    session = spark.newSession()
    for key, value in SMALL_CLUSTER_CONF.items():
        session.conf.set(key, value)
    text = F.repeat(
        F.concat(F.hex(F.expr("if(id % 3 = 0, -1, xxhash64(id))")), F.lit(" ")), 70
    )
    return session.range(0, 9000, 1, 4).select(
        F.xxhash64("id").alias("doc_id"), F.lower(text).alias("text")
    )


def find_skew_join_plans(plans, join_key):
    return [
        plan
        for plan in plans
        if "SortMergeJoin(skew=true)" in plan and f"Left keys [1]: [{join_key}#" in plan
    ]


def test_write_archive_uses_skew_join_for_duplicate_pages(docs, tmp_path):
    with executed_plans(docs.sparkSession) as plans:
        index = warc.write_archive(
            docs.selectExpr("doc_id AS page_id", "'' AS url", "text AS html"),
            str(tmp_path),
        )
    assert (
        find_skew_join_plans(plans, "content")
        and index.filter("record_type = 'revisit'").count() == 2999
    )


def test_secret_scan_uses_skew_join_for_duplicate_blobs(docs, tmp_path):
    with executed_plans(docs.sparkSession) as plans:
        findings = BlobLedger(docs.sparkSession, str(tmp_path)).scan(
            docs.withColumn("text", F.left("text", F.lit(16)))
        )
        assert len(findings.collect()) == 9000
    assert find_skew_join_plans(plans, "blob")


def test_find_near_duplicates_uses_skew_join_for_duplicate_texts(docs):
    with executed_plans(docs.sparkSession) as plans:
        assert (
            len(
                {
                    row.component_id
                    for row in simhash.find_near_duplicates(docs).collect()
                }
            )
            == 6001
        )
    assert find_skew_join_plans(plans, "fingerprint")


def test_connected_components_uses_skew_join_for_high_degree_nodes(docs):
    with executed_plans(docs.sparkSession) as plans:
        roots = connected_components(
            docs.selectExpr("xxhash64(text) AS node", "doc_id AS neighbour")
        )
    assert (
        find_skew_join_plans(plans, "node")
        and roots.select("root").distinct().count() == 6001
    )
