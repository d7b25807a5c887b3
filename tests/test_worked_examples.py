"""Test against hand-computed results to catch bugs shared by a query and its reference SQL."""

from cartcast.plans import audits, evaluation, features, ingest, serving
from tests.comparison import assert_rows
from tests.shops import FOUR_USER_DATASET, at, lines, write_dataset

USER_1_PROFILE = (3, 8.5, 8.5, 2.0, 8, 0)
USER_4_PROFILE = (1, 2.0, 2.0, 1.0, 10, 3)


def test_user_profile_includes_only_history_orders_with_lines(spark, four_users_dir):
    assert_rows(
        features.user_profile(spark, four_users_dir),
        [(1, *USER_1_PROFILE), (2, 2, 0.0, 0.0, 1.5, 20, 5), (4, *USER_4_PROFILE)],
    )


def test_first_purchase_features_are_imputed_with_zeros_and_medians(
    spark, four_users_dir
):
    assert_rows(
        features.target_basket_features(spark, four_users_dir),
        [
            (104, 10, 1, 1, 1, 3, 2 / 3, 4 / 3, 3, *USER_1_PROFILE, 4.0, 0.5, 2.0, 1.5),
            (104, 13, 2, 0, 1, 0, 0.0, 7 / 6, 0, *USER_1_PROFILE, 2.0, 0.0, 2.0, 1.5),
            (301, 11, 1, 0, 3, 0, 0.0, 7 / 6, 0, *[None] * 6, 2.0, 0.0, 2.0, 1.5),
            (403, 11, 1, 1, 4, 1, 0.0, 1.0, 2, *USER_4_PROFILE, 2.0, 0.0, 2.0, 1.5),
        ],
    )


def test_basket_accuracy_counts_first_purchases_as_misses(spark, four_users_dir):
    assert_rows(
        evaluation.basket_accuracy(spark, four_users_dir),
        [(1, 2, 1, 1, 1, 2 / 3), (3, 1, 1, 0, 0, 0.0), (4, 1, 0, 0, 0, 0.0)],
    )


def test_prediction_ttl_includes_write_time_and_excludes_expiry_time(spark, tmp_path):
    # Predictions are written at second 7 for user 2, and at seconds 7 and 1,806 for user 1.
    lookups = [
        (2, 6),
        (2, 7),
        (2, 3_606),
        (2, 3_607),
        (1, 1_805),
        (1, 1_806),
        (3, 7),
        (None, 7),
    ]
    requests = [
        (request_id, user_id, at(second))
        for request_id, (user_id, second) in enumerate(lookups)
    ]
    data_dir = write_dataset(
        tmp_path, {**FOUR_USER_DATASET, "prediction_requests": [*requests, requests[1]]}
    )
    miss_response = False, None, "No prediction found"

    assert_rows(
        serving.serve_prediction_requests(spark, data_dir).drop(
            "user_id", "requested_at"
        ),
        [
            *((request_id, *miss_response) for request_id in (0, 3, 6, 7)),
            (1, True, [(12, 0.5)], None),
            (2, True, [(12, 0.5)], None),
            (4, True, [(10, 0.6), (13, 0.0), (10, 0.6)], None),
            (5, True, [(11, 0.2)], None),
        ],
    )
    hit_rates_df = serving.request_hit_rates(spark, data_dir).drop("hour_start")
    assert_rows(hit_rates_df, [(6, 3, 0.5), (2, 1, 0.5)])


def test_reordered_flags_are_validated_against_users_earlier_orders(spark, tmp_path):
    history_lines = [
        *lines(101, (10, 1), (11, 0), (11, 1)),
        *lines(102, (10, 0), (11, 1), (12, None), (None, 1)),
        *lines(202, (10, 0)),
        *lines(999, (10, 1)),
    ]
    data_dir = write_dataset(
        tmp_path, {**FOUR_USER_DATASET, "order_products_prior": history_lines}
    )
    assert_rows(
        audits.reordered_flag_audit(spark, data_dir),
        [
            (101, 1, 1, 10, 1, 0),
            (101, 1, 1, 11, 1, 0),
            (102, 1, 2, 10, 0, 1),
            (102, 1, 2, 12, None, 0),
        ],
    )


def test_single_nonconforming_value_widens_inferred_type_and_marks_record_malformed(
    spark, tmp_path
):
    # These records are synthetic, including the malformed ones.
    records = [
        "order_id,product_id,add_to_cart_order,reordered",
        '1,2147483648," 007 ",0',
        "2,,1.5,1",
        "",
        "3,4,1,yes",
        "4,5",
        "5,6,1,0,surplus",
    ]
    export_lines = [
        (n, "order_products_prior", "a.csv", n, text)
        for n, text in enumerate(records, 1)
    ]
    data_dir = write_dataset(tmp_path, {"export_lines": export_lines})

    assert_rows(
        ingest.infer_csv_schema(spark, data_dir).select(
            "column_position", "inferred_type"
        ),
        [(1, "int"), (2, "bigint"), (3, "double"), (4, "string")],
    )
    assert_rows(
        ingest.csv_damaged_records(spark, data_dir).select("line_no", "reason"),
        [
            (3, "bad_number"),
            (5, "bad_number"),
            (6, "too_few_fields"),
            (7, "too_many_fields"),
        ],
    )
