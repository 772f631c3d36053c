"""Test that models beat simple baselines on held-out sales and have no target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from deedbook.models import logistic, queries, segments
from deedbook.sources.tables import TABLE_SCHEMAS
from tests.builders import frame, sale, read_table_rows, write_tables
from tests.compare import query_shared_table


def copy_tables_with_overrides(
    source_dir, target_dir, table: str, get_overrides
) -> str:
    """Copy the input tables, applying any values from `get_overrides` to each row of `table`."""
    tables = {name: read_table_rows(source_dir, name) for name in TABLE_SCHEMAS}
    tables[table] = [row | (get_overrides(row) or {}) for row in tables[table]]
    return write_tables(target_dir, **tables)


def assert_same_scores(spark, query, folders, *columns, between):
    scores, other_scores = (
        {row[:-1]: row[-1] for row in query(spark, folder).select(*columns).collect()}
        for folder in folders
    )
    assert scores and scores == pytest.approx(other_scores, rel=1e-6)
    assert all(between[0] <= score <= between[1] for score in scores.values())


def test_valuation_model_beats_previous_year_median_baseline(spark, sample_folder):
    sales = query_shared_table(sample_folder, "live_sales")
    scored = queries.price_valuation_model(spark, sample_folder).toPandas()
    assert sorted(scored.tran_uid) == sorted(sales.query("sale_year >= 2022").tran_uid)
    baseline = sales.query("sale_year == 2021").price.median()
    errors = [
        np.log(p / scored.price).abs().median()
        for p in (scored.predicted_price, baseline)
    ]
    assert errors[0] <= 0.6 * errors[1]


def test_valuation_model_fits_expensive_district_despite_nominal_prices(
    spark, tmp_path
):
    properties = [
        sale(
            property_id=str(n),
            district=district,
            postcode=f"{district} 1AA",
            price=price,
        )
        for n, (district, price) in enumerate(
            [("B1", 200_000)] * 100 + [("W1", 3_000_000)] * 20
        )
    ]
    sales = [
        row | {"date_tran": f"{year}-01-01"}
        for row in properties
        for year in (2019, 2021, 2022)
    ]
    sales += [row | {"price": 1, "date_tran": "2021-06-01"} for row in properties[::4]]
    sales = [row | {"tran_uid": str(n)} for n, row in enumerate(sales)]
    folder = write_tables(
        tmp_path, stored_properties=properties, stored_transactions=sales
    )
    scored = queries.price_valuation_model(spark, folder).toPandas()
    assert (
        len(scored) == 120
        and (scored.predicted_price / scored.price).between(0.9, 1.1).all()
    )


def test_valuation_model_has_no_target_leakage(spark, awkward_folder, tmp_path):
    def inflate_price(row):
        return row["date_tran"] >= "2022" and {"price": row["price"] * 3}

    folders = awkward_folder, copy_tables_with_overrides(
        awkward_folder, tmp_path, "stored_transactions", inflate_price
    )
    query = queries.price_valuation_model
    assert_same_scores(
        spark, query, folders, "tran_uid", "predicted_price", between=(1, 1e9)
    )


def test_type_classifier_beats_majority_class_baseline(spark, sample_folder):
    sales = query_shared_table(sample_folder, "recorded_sales")
    training = sales[sales.ptype.isin([*"DSTFO"]) & (sales.sale_date < "2020-01-01")]
    scored = queries.property_type_classifier(spark, sample_folder).toPandas()
    assert sorted([*scored.seq, *training.seq]) == sorted(sales.seq)
    labelled = scored.dropna(subset="known_ptype")
    baseline = (labelled.known_ptype == training.ptype.mode()[0]).mean()
    assert (labelled.known_ptype == labelled.predicted_ptype).mean() >= baseline + 0.4


def test_type_classifier_has_no_target_leakage(spark, awkward_folder, tmp_path):
    def override_type(row):
        return (row["date_tran"] or "") >= "2020" and {"ptype": "O"}

    folders = awkward_folder, copy_tables_with_overrides(
        awkward_folder, tmp_path, "sale_records", override_type
    )
    columns = ("seq", "predicted_ptype", "confidence")
    assert_same_scores(
        spark, queries.property_type_classifier, folders, *columns, between=(0, 1)
    )


def test_address_match_model_is_accurate_on_held_out_labels(spark, sample_folder):
    scored = queries.address_match_model(spark, sample_folder).toPandas().dropna()
    assert (
        len(scored) >= 200
        and (scored.same_property == scored.predicted_same).mean() >= 0.9
    )


def test_address_match_model_is_symmetric_and_has_no_target_leakage(
    spark, awkward_folder, tmp_path
):
    def swap_and_relabel(row):
        overrides = {
            "left_seq": row["right_seq"],
            "right_seq": row["left_seq"],
            "same_property": True,
        }
        return row["reviewed_on"] >= date(2023, 5, 1) and overrides

    folders = awkward_folder, copy_tables_with_overrides(
        awkward_folder, tmp_path, "reviewed_pairs", swap_and_relabel
    )
    columns = ("review_id", "match_probability")
    assert_same_scores(
        spark, queries.address_match_model, folders, *columns, between=(0, 1)
    )


def test_volume_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    forecast = queries.district_volume_forecast(spark, sample_folder).toPandas()
    sales = query_shared_table(sample_folder, "live_sales")
    sales = sales[sales.district.isin(sales.query("sale_year < 2022").district)]
    assert len(forecast) == 12 * sales.district.nunique()
    assert forecast.actual_count.sum() == (sales.sale_year == 2022).sum()
    assert forecast.naive_count.sum() == (sales.sale_year == 2021).sum()
    errors = (
        forecast[["forecast_count", "naive_count"]]
        .sub(forecast.actual_count, axis=0)
        .pow(2)
        .sum()
    )
    assert errors.forecast_count <= 0.8 * errors.naive_count


def copy_tables_without_sales_from(year: int, source_dir, target_dir) -> str:
    def mark_deleted(row):
        return row["date_tran"] >= str(year) and {"record_stat": "D"}

    return copy_tables_with_overrides(
        source_dir, target_dir, "stored_transactions", mark_deleted
    )


def test_volume_forecast_has_no_target_leakage(spark, awkward_folder, tmp_path):
    folders = awkward_folder, copy_tables_without_sales_from(
        2022, awkward_folder, tmp_path
    )
    columns = ("district", "sale_month", "forecast_count")
    assert_same_scores(
        spark, queries.district_volume_forecast, folders, *columns, between=(0, 1e3)
    )


def test_resale_propensity_ranks_resold_properties_higher(spark, sample_folder):
    scored = (
        queries.resale_propensity(spark, sample_folder)
        .toPandas()
        .set_index("property_id")
    )
    sales = query_shared_table(sample_folder, "live_sales")
    prior_counts = sales.query("sale_year < 2018").property_id.value_counts()
    holdout_ids = {*sales.query("2018 <= sale_year <= 2022").property_id}
    assert scored.earlier_sales.to_dict() == prior_counts.to_dict()
    assert {*scored.query("was_resold").index} == holdout_ids & {*prior_counts.index}

    n_pos = scored.was_resold.sum()
    n_neg = (~scored.was_resold).sum()
    u_statistic = (
        scored.resale_probability.rank()[scored.was_resold].sum()
        - n_pos * (n_pos + 1) / 2
    )
    assert u_statistic / (n_pos * n_neg) >= 0.57


def test_resale_propensity_has_no_target_leakage(spark, awkward_folder, tmp_path):
    folders = awkward_folder, copy_tables_without_sales_from(
        2018, awkward_folder, tmp_path
    )
    columns = ("property_id", "resale_probability")
    assert_same_scores(
        spark, queries.resale_propensity, folders, *columns, between=(0, 1)
    )


def test_classifier_learns_from_small_scale_features(spark):
    training_df = spark.range(40).select("id", logistic.feature_array(["id / 1000"]))
    model = logistic.fit_classifier(training_df, col("id") >= 20)
    scored = logistic.with_probabilities(training_df, model).collect()
    assert all((row.probabilities[1] > 0.5) == (row.id >= 20) for row in scored)


@pytest.mark.parametrize("code", ["D", "S", "O"])
def test_type_classifier_trained_on_single_class_predicts_that_class(
    spark, tmp_path, code
):
    records = [sale(date_tran="2001-01-01", ptype=code), dict.fromkeys(sale())]
    folder = write_tables(tmp_path, sale_records=records)
    (row,) = queries.property_type_classifier(spark, folder).collect()
    assert (row.known_ptype, row.predicted_ptype, row.confidence) == (None, code, 1)


@pytest.mark.parametrize(
    ("years", "chance"), [([2001], 0), ([2001, 2014], 1), ([2016], 0.5)]
)
def test_resale_propensity_handles_insufficient_training_data(
    spark, tmp_path, years, chance
):
    sales = [
        sale(property_id="A", tran_uid=str(y), date_tran=f"{y}-01-01") for y in years
    ]
    folder = write_tables(tmp_path, stored_transactions=sales)
    assert queries.resale_propensity(spark, folder).first().resale_probability == chance


def test_each_outcode_is_assigned_to_nearest_centroid(spark, sample_folder):
    markets = (
        queries.outcode_market_segments(spark, sample_folder)
        .toPandas()
        .set_index("outcode")
    )
    sales = query_shared_table(sample_folder, "live_sales").query(
        "outcode.str.len() >= 2"
    )
    stats = (
        np.log(sales.price)
        .groupby(sales.outcode)
        .agg(["mean", "size"])
        .query("size >= 10")
    )
    assert markets.mean_log_price.to_dict() == pytest.approx(stats["mean"].to_dict())

    features = markets[list(segments.FEATURES)]
    scaled = features / features.std(ddof=0)
    centroids = scaled.groupby(markets.segment_no).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.mean_log_price.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1) + 1) == list(markets.segment_no)


def test_identical_markets_share_a_segment_with_few_distinct_feature_vectors(spark):
    markets = {
        "B1": (300, 10),
        "B2": (100, 13),
        "B3": (300, 17),
        "B4": (200, 9),
        "B": (50, 30),
    }
    rows = [
        (o, price, "T", "N")
        for o, (price, count) in markets.items()
        for _ in range(count)
    ]
    sales_df = frame(
        spark, rows, "outcode STRING, price BIGINT, ptype STRING, old_new STRING"
    )
    result = segments.segment_outcodes(sales_df).select("outcode", "segment_no")
    assert dict(result.collect()) == {"B2": 1, "B1": 2, "B3": 2}


def test_entity_resolution_links_held_out_matches_without_leakage(
    spark, sample_folder, tmp_path
):
    entities = (
        queries.resolve_property_entities(spark, sample_folder)
        .toPandas()
        .set_index("seq")
    )
    assert len(entities) == len(read_table_rows(sample_folder, "sale_records"))
    groups = entities.reset_index().groupby("entity_seq").seq
    assert (groups.min() == groups.min().index).all()
    assert (entities.entity_seq.map(groups.size()) == entities.entity_sales).all()

    reviews = read_table_rows(sample_folder, "reviewed_pairs")
    entity_by_seq = entities.entity_seq
    holdout = [
        review for review in reviews if review["reviewed_on"] >= date(2023, 5, 1)
    ]
    for label, min_rate, max_rate in ((True, 0.75, 1), (False, 0, 0.05)):
        pairs = [
            (r["left_seq"], r["right_seq"])
            for r in holdout
            if r["same_property"] is label
        ]
        assert (
            min_rate
            <= np.mean([entity_by_seq[a] == entity_by_seq[b] for a, b in pairs])
            <= max_rate
        )

    def mark_non_match(review):
        return review["reviewed_on"] >= date(2023, 5, 1) and {"same_property": False}

    relabelled_folder = copy_tables_with_overrides(
        sample_folder, tmp_path, "reviewed_pairs", mark_non_match
    )
    result = queries.resolve_property_entities(spark, relabelled_folder).select(
        "seq", "entity_seq"
    )
    assert dict(result.collect()) == entity_by_seq.to_dict()


def test_entity_resolution_falls_back_to_property_key_with_single_class(
    spark, tmp_path
):
    records = [
        sale(),
        sale(street="ELM RD"),
        sale(postcode="B1 9ZZ"),
        dict.fromkeys(sale()),
    ]
    reviews = [(n, 1, 2, date(2023, 1, 1), True) for n in range(9)]
    folder = write_tables(tmp_path, sale_records=records, reviewed_pairs=reviews)
    result = queries.resolve_property_entities(spark, folder).orderBy("seq").collect()
    assert [row[2:] for row in result] == [(1, 2), (2, 1), (1, 2), (4, 1)]
