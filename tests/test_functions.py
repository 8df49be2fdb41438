from datetime import date
from itertools import groupby

from pyspark.sql import functions as F

from cohortvalue.functions import activity, numeric, value
from cohortvalue.functions.dates import parse_date
from cohortvalue.functions.identity import compact_text, row_digest
from cohortvalue.sources.tables import create_local_df
from tests.samples import NAN


def apply(spark, func, inputs, data_type):
    df = create_local_df(spark, ({"x": item} for item in inputs), f"x {data_type}")
    return [row[0] for row in df.select(func(F.col("x"))).collect()]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    # Synthetic malformed dates.
    invalid = [None, "", "unknown", "2023-02-29", "0000-01-01", "2024-1-05", "2024"]
    invalid += [" 2024-01-05", "2024-01-05\n", "٢٠٢٤-01-05"]
    assert apply(spark, parse_date, ["2024-02-29", *invalid], "string") == [
        date(2024, 2, 29)
    ] + [None] * len(invalid)


def test_bitmask_functions_match_brute_force_for_all_masks(spark):
    mask = F.col("id")
    actual = spark.range(2**15).select(
        mask,
        activity.is_active_on(mask, 7),
        activity.count_active_days(mask, 3, 5),
        activity.longest_streak(mask, 1, 14),
    )
    for bits, active_on_day_7, active_day_count, streak in actual.collect():
        days = [bits >> day & 1 for day in range(15)]
        assert (active_on_day_7, active_day_count) == (days[7], sum(days[3:6]))
        assert streak == max(sum(run) for _, run in groupby(days[1:]))


def test_bitmasks_support_days_up_to_62(spark):
    def streak_from(day):
        return activity.longest_streak(
            activity.day_bitmask(day) + activity.day_bitmask(day + 1), 1, 62
        )

    assert apply(spark, streak_from, [0, 31, 61], "int") == [1, 2, 2]


def test_label_validation_uses_exclusive_threshold_and_rejects_missing_values(spark):
    cases = {
        0.0: True,
        0.0011: True,
        0.001: False,
        0.0005: False,
        -3.0: False,
        NAN: False,
        None: False,
    }
    assert apply(spark, value.is_usable_label, cases, "double") == list(cases.values())


def test_expected_value_is_zeroed_strictly_below_optional_threshold(spark):
    probabilities = [0.0069, 0.007]
    revenue = F.lit(1000.0)
    assert apply(
        spark,
        lambda p: value.expected_value(p, revenue, 0.007),
        probabilities,
        "double",
    ) == [0.0, 7.0]
    assert apply(
        spark, lambda p: value.expected_value(p, revenue, None), [0.001], "double"
    ) == [1.0]


def test_top_percent_count_floors_float_product_with_minimum_of_one(spark):
    sizes = [1, 99, 100, 199, 2**40]
    assert apply(spark, lambda n: value.top_percent_count(n, 29), sizes, "long") == [
        max(1, int(n * 0.29)) for n in sizes
    ]


def test_clip_preserves_null(spark):
    assert apply(
        spark, lambda x: numeric.clip(x, 0.0, 5.0), [-1.0, 2.0, 9.0, None], "double"
    ) == [0.0, 2.0, 5.0, None]


def test_statistics_of_constant_column_are_zero_or_null(spark):
    df = spark.range(1000, numPartitions=7).select(
        F.lit(0.1).alias("same"), F.col("id").cast("double")
    )
    constant_col, id_col = F.col("same"), F.col("id")
    single_value_std = numeric.sample_std(F.when(id_col == 0, id_col))
    assert tuple(
        df.agg(
            numeric.sample_std(constant_col),
            numeric.pearson_corr(constant_col, id_col),
            single_value_std,
        ).first()
    ) == (0.0, None, None)


def test_compact_text_distinguishes_long_strings_differing_in_last_character(spark):
    texts = ["", "short", "x" * 70_000 + "a", "x" * 70_000 + "b"]
    compacted = [bytes(item) for item in apply(spark, compact_text, texts, "string")]
    assert len(set(compacted)) == len(texts) and max(map(len, compacted)) == 32


def test_row_digests_match_only_for_equal_rows(spark):
    distinct_rows = [
        ("a|1:b", "c", 0.0),
        ("a", "b|1:c", 0.0),
        ("", None, 0.0),
        (None, "", 0.0),
        ("", "", None),
        ("", "", 0.0),
    ]
    records = (dict(zip("abc", row)) for row in [*distinct_rows, ("", "", -0.0)])
    df = create_local_df(spark, records, "a string, b string, c double")
    digests = [bytes(row[0]) for row in df.select(row_digest(df.schema)).collect()]
    assert len(set(digests)) == len(distinct_rows) and digests[-1] == digests[-2]
