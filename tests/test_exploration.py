import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortvalue.operators import distributions
from cohortvalue.operators.correlation import correlation_matrix
from cohortvalue.plans.exploration import run_exploration
from cohortvalue.queries import cohorts, event_log, exploration
from cohortvalue.sources.schemas import LABELLED_EVENTS_SCHEMA
from cohortvalue.sources.tables import create_local_df
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import make_event, write_rows


def test_written_reports_match_reference_sql(spark, awkward_dir, tmp_path):
    summary = run_exploration(
        spark, f"{awkward_dir}/app_events.parquet", str(tmp_path)
    ).first()
    sql_by_report = {
        "column_profile": event_log.EVENT_LOG_PROFILE_SQL,
        "label_audit": event_log.LABEL_AUDIT_SQL,
        "revenue_histogram": exploration.REVENUE_HISTOGRAM_SQL,
        "revenue_concentration": exploration.REVENUE_CONCENTRATION_SQL,
        "category_shares": exploration.CATEGORY_SHARES_SQL,
        "revenue_box_by_country": exploration.REVENUE_BOX_BY_COUNTRY_SQL,
        "event_count_summary": exploration.DESCRIBE_EVENT_COUNTS_SQL,
        "early_revenue_correlation": exploration.EARLY_REVENUE_CORRELATION_SQL,
        "cohort_retention": cohorts.COHORT_RETENTION_SQL,
        "retention_curve": cohorts.RETENTION_CURVE_SQL,
    }
    for name, sql in sql_by_report.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), sql, awkward_dir)
    users = pd.read_parquet(tmp_path / "user_features")
    assert (len(users), users.first_year_revenue_capped_98.max()) == (
        summary.users,
        summary.cap_98,
    )
    assert len(pd.read_parquet(tmp_path / "correlation_matrix")) == 820


def test_exploration_handles_log_without_valid_rows(spark, tmp_path):
    log_path = write_rows(
        tmp_path / "log",
        [make_event(1, "01-01", "01-01", country=None)],
        LABELLED_EVENTS_SCHEMA,
    )
    assert_same_rows(
        run_exploration(spark, log_path, str(tmp_path / "out")),
        [(1, 0, 0, 0, None, None, None, None)],
    )
    assert list(pd.read_parquet(tmp_path / "out" / "event_count_summary").n) == [0] * 6


def test_histogram_assigns_constant_label_to_first_bin(spark):
    users = create_local_df(
        spark, [{"first_year_revenue": 0.0}] * 3, "first_year_revenue double"
    )
    assert_same_rows(
        distributions.revenue_histogram(users, bins=2),
        [("all", 1, 0.0, 0.0, 3), ("all", 2, 0.0, 0.0, 0)],
    )


def test_correlations_are_pairwise_complete_and_stable_with_large_offsets(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(400, 3)), columns=["plain", "gappy", "offset"])
    pdf["gappy"] = (pdf.gappy + pdf.plain).mask(rng.random(400) < 0.3)
    pdf["offset"] += pdf.plain + 1e9
    pdf["constant"] = 0.1
    pdf["constant_where_gappy"] = np.where(pdf.gappy.isna(), pdf.plain, 0.7)
    pdf.loc[0, "offset"] = np.nan
    expected = pdf.corr()
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    actual = correlation_matrix(df, list(pdf.columns)).collect()
    assert len(actual) == 10
    for left, right, corr in actual:
        expected_corr = expected.loc[left, right]
        assert (
            corr is None
            if np.isnan(expected_corr)
            else corr == pytest.approx(expected_corr, abs=1e-6)
        )
