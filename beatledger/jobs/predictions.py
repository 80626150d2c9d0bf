"""Predictive models trained on the exports, each scored on held-out data.

The models predict which shops will lapse, which visits will convert to an order, which products an
outlet will buy next, and the type of an untagged outlet.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    exp,
    explode,
    greatest,
    lit,
    ln,
    row_number,
    sequence,
    size,
    struct,
    weekday,
    when,
)

from beatledger.functions.calendar import REPORTING_MONTHS
from beatledger.functions.cells import UNTAGGED
from beatledger.functions.measures import total
from beatledger.functions.ordering import top_label_by
from beatledger.jobs.activity import visit_rollup
from beatledger.jobs.loading import (
    load_order_lines,
    load_outlets,
    load_visit_lines,
    read_lines,
)
from beatledger.jobs.products import filter_purchases
from beatledger.jobs.retention import MONTHLY_BANDS
from beatledger.operators.hot_keys import skew_aware_lookup
from beatledger.operators.relational import attach_scalars, densify, lookup, rank_axis
from beatledger.sources.landed import read_raw
from beatledger.workspace import materialize, staged

# Round coefficients so that scores do not depend on task completion order.
_ROUND_DIGITS = 6

TRAINING_MONTHS = ("April", "May", "June")
TEST_MONTHS = ("July", "August")

# Features that are available before a visit takes place.
_CATEGORICAL_FEATURES = ("outlet_id", "rep", "outlet_type", "zone_name", "weekday")

# Prior weight, in visits, for smoothing target encodings towards the overall conversion rate.
_PRIOR_VISITS = 5

# Prior weight, in outlets, for shrinking a group's purchase rate towards its parent group's.
PRIOR_OUTLETS = 100

# Additive smoothing of product counts per type, so an unseen product never gives zero probability.
SMOOTHING = 0.5


def fit_probability_model(
    train_df: DataFrame, features: Mapping[str, Column], label_col: str
) -> Column:
    """Fit a logistic regression and return its probability as an expression over the same columns.

    The features and ``label_col`` must be non-null. Unless both classes are present, no model is
    fitted and the smoothed positive rate is returned.
    """
    feature_cols = [feature.alias(name) for name, feature in features.items()]
    labelled_df = materialize(
        train_df.select(*feature_cols, col(label_col).cast("double").alias("label"))
    )
    num_rows, num_positive = labelled_df.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positive in (0, num_rows):
        return lit((num_positive + 1) / (num_rows + 2))
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    # IRLS converges in a few iterations; the L2 penalty has the weight of one training example.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=1 / num_rows, tol=1e-3
    ).fit(assembled_df)
    terms = [
        feature * round(float(weight), _ROUND_DIGITS)
        for weight, feature in zip(model.coefficients, features.values())
    ]
    log_odds = sum(terms, lit(round(model.intercept, _ROUND_DIGITS)))
    return 1 / (1 + exp(-log_odds))


def _build_shop_snapshots(visit_lines: DataFrame, horizon_days: int) -> DataFrame:
    """Build point-in-time shop features as of one and two horizons (``back``) before the last date.

    The ``lapsed`` label is true if the shop placed no order in the following horizon. No other
    column uses data from after the snapshot date.
    """
    dated_lines = visit_lines.filter(col("visit_date").isNotNull())
    daily_sales = dated_lines.groupBy("shop", "visit_date").agg(
        F.sum("net").alias("net")
    )
    return (
        attach_scalars(
            daily_sales, dated_lines.agg(F.max("visit_date").alias("latest"))
        )
        .withColumn("back", explode(lit([1, 2])))
        .withColumn(
            "age", datediff("latest", "visit_date") - col("back") * horizon_days
        )
        .filter(col("age") >= -horizon_days)
        .groupBy("shop", "back")
        .agg(
            F.min(when(col("age") >= 0, col("age"))).alias("days_since"),
            F.max("age").alias("tenure_days"),
            count_if(col("age") >= 0).alias("order_days"),
            count_if((col("age") >= 0) & (col("age") < horizon_days)).alias(
                "recent_days"
            ),
            total("net", where=col("age") >= 0).alias("net"),
            (F.min("age") >= 0).alias("lapsed"),
        )
        .filter(col("order_days") > 0)
    )


def predict_lapse_risk(
    visit_lines: DataFrame, horizon_days: int = MONTHLY_BANDS.active
) -> DataFrame:
    """Return each shop's ``risk`` as of ``horizon_days`` before the last visit, and its outcome.

    The model is trained on the snapshot from one horizon earlier, so neither its training features
    nor its labels overlap the test period.
    """
    snapshots = materialize(_build_shop_snapshots(visit_lines, horizon_days))
    features = {
        "recency": ln(1 + col("days_since")),
        "tenure": ln(1 + col("tenure_days")),
        "frequency": ln("order_days"),
        "recent_frequency": ln(1 + col("recent_days")),
        "value": ln(1 + greatest("net", lit(0))),
    }
    risk = fit_probability_model(snapshots.filter(col("back") == 2), features, "lapsed")
    return snapshots.filter(col("back") == 1).select(
        "shop", "days_since", "lapsed", risk.alias("risk")
    )


def run_lapse_risk_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict each shop's risk of not ordering for 30 days, tested on the export's last 30 days."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    return predict_lapse_risk(visit_lines)


def _compute_target_stats(train_visits: DataFrame, last_month: str) -> DataFrame:
    """Count visits and orders per feature value, overall and before the last training month."""
    is_early = col("period_name") != last_month
    return train_visits.groupingSets(
        [[feature] for feature in _CATEGORICAL_FEATURES], *_CATEGORICAL_FEATURES
    ).agg(
        count("*").alias("visits"),
        count_if("ordered").alias("orders"),
        count_if(is_early).alias("early_visits"),
        count_if(is_early & col("ordered")).alias("early_orders"),
    )


def _encode_log_odds(
    visits: DataFrame, target_stats: DataFrame, base_rate: float
) -> DataFrame:
    """Target-encode each feature as smoothed log odds, using training months before the visit's."""
    count_cols = ["visits", "orders", "early_visits", "early_orders"]
    visit_count = coalesce(
        when(col("scored"), col("visits")).otherwise(col("early_visits")), lit(0)
    )
    order_count = coalesce(
        when(col("scored"), col("orders")).otherwise(col("early_orders")), lit(0)
    )
    prior_positive = _PRIOR_VISITS * base_rate
    prior_negative = _PRIOR_VISITS * (1 - base_rate)
    log_odds = ln(order_count + prior_positive) - ln(
        visit_count - order_count + prior_negative
    )
    encoded_df = visits
    for feature in _CATEGORICAL_FEATURES:
        feature_stats = target_stats.filter(col(feature).isNotNull()).select(
            feature, *count_cols
        )
        encoded_df = skew_aware_lookup(
            encoded_df, feature_stats, [feature], spread_by="visit_id", counted=visits
        )
        encoded_df = encoded_df.withColumn(f"{feature}_odds", log_odds).drop(
            feature, *count_cols
        )
    return encoded_df


def visit_conversion(
    order_lines: DataFrame,
    training_months: Sequence[str] = TRAINING_MONTHS,
    test_months: Sequence[str] = TEST_MONTHS,
) -> DataFrame:
    """Return the order ``probability`` and actual outcome of every visit in the test months.

    The model is a logistic regression on the target-encoded outlet, rep, outlet type, zone and
    weekday. It is fitted on the last training month with encodings from the earlier months, which
    prevents target leakage. Training uses only values booked in the training months.
    """
    is_training = col("period_name").isin(*training_months)
    rollup_df = visit_rollup(
        order_lines.filter(col("period_name").isin(*training_months, *test_months)),
        ["period_name", "order_ts", "outlet_id", "rep", "outlet_type", "zone_name"],
        measures=[(total("net", where=is_training) > 0).alias("ordered")],
    )
    derived_cols = [
        coalesce(weekday(col("order_ts").cast("date")), lit(-1)).alias("weekday"),
        (~is_training).alias("scored"),
    ]
    visits = staged(
        rollup_df.select("*", *derived_cols).drop("order_ts", "net", "line_count"),
        "visits",
    )
    target_stats = staged(
        _compute_target_stats(visits.filter(~col("scored")), training_months[-1]),
        "records",
    )
    weekday_stats = target_stats.filter(col("weekday").isNotNull())
    base_rate = weekday_stats.select(
        (total("orders") + 1) / (total("visits") + 2)
    ).first()[0]
    encoded_df = materialize(
        _encode_log_odds(
            visits.filter(col("period_name").isin(training_months[-1], *test_months)),
            target_stats,
            base_rate,
        )
    )
    features = {feature: col(f"{feature}_odds") for feature in _CATEGORICAL_FEATURES}
    probability = fit_probability_model(
        encoded_df.filter(~col("scored")), features, "ordered"
    )
    return encoded_df.filter(col("scored")).select(
        "visit_id", "productive", probability.alias("probability")
    )


def run_visit_conversion_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict the order probability of each July and August visit, training on April to June."""
    order_lines = load_order_lines(read_raw(spark, source, "order_lines"))
    return visit_conversion(order_lines)


def _build_outlet_profiles(purchases: DataFrame) -> DataFrame:
    """Return each outlet's peer group (most frequent type and zone pair) and distinct products."""
    grouping_sets = [["outlet_id", "peers"], ["outlet_id", "product"]]
    return (
        purchases.select(
            "outlet_id", "product", struct("outlet_type", "zone_name").alias("peers")
        )
        .groupingSets(grouping_sets, "outlet_id", "peers", "product")
        .agg(count("*").alias("n"))
        .groupBy("outlet_id")
        .agg(
            top_label_by("peers", "n").alias("peers"),
            collect_list("product").alias("products"),
        )
    )


def _rank_products_by_peer_group(profiles: DataFrame, prior_weight: float) -> DataFrame:
    """Compute each product's ``score`` and rank (``place``) in every peer group.

    The score is the share of the group's outlets that buy the product, shrunk towards the share for
    that outlet type, which in turn is shrunk towards the national share.
    """
    buyer_counts = (
        profiles.select("peers", explode("products").alias("product"))
        .groupBy("peers", "product")
        .agg(count("*").alias("n"))
    )
    group_sizes = profiles.groupBy("peers").agg(count("*").alias("outlets"))
    grid = densify(
        buyer_counts.select("product").distinct(),
        rank_axis(group_sizes, "peers", name="group_no"),
        "group_no",
    )
    product_window = Window.partitionBy("product")
    type_window = Window.partitionBy("product", "peers.outlet_type")
    national_share = F.sum("n").over(product_window) / F.sum("outlets").over(
        product_window
    )
    type_share = (F.sum("n").over(type_window) + prior_weight * national_share) / (
        F.sum("outlets").over(type_window) + prior_weight
    )
    peer_share = (col("n") + prior_weight * type_share) / (
        col("outlets") + prior_weight
    )
    rank = row_number().over(
        Window.partitionBy("peers").orderBy(desc("score"), "product")
    )
    return (
        grid.join(buyer_counts, ["peers", "product"], "left")
        .fillna({"n": 0})
        .select("peers", "product", peer_share.alias("score"))
        .withColumn("place", rank)
    )


def recommend_skus(
    order_lines: DataFrame,
    top_n: int = 5,
    training_months: Sequence[str] = TRAINING_MONTHS,
    test_months: Sequence[str] = TEST_MONTHS,
    prior_weight: float = PRIOR_OUTLETS,
) -> DataFrame:
    """Recommend the top products each outlet has not bought, flagging those it bought later.

    Outlets are not cross joined with the catalogue. An outlet that buys k products excludes at most
    k entries of its peer group's ranking, so only the first k + ``top_n`` ranks are needed.
    """
    purchases = filter_purchases(order_lines)
    profiles = materialize(
        _build_outlet_profiles(
            purchases.filter(col("period_name").isin(*training_months))
        )
    )
    candidate_ranks = profiles.select(
        "outlet_id",
        "peers",
        explode(sequence(lit(1), size("products") + top_n)).alias("place"),
    )
    join_keys = ["outlet_id", "product"]
    train_purchases = profiles.select("outlet_id", explode("products").alias("product"))
    rank_window = Window.partitionBy("outlet_id").orderBy("place")
    test_purchases = (
        purchases.filter(col("period_name").isin(*test_months))
        .select(*join_keys)
        .distinct()
        .withColumn("bought_later", lit(True))
    )
    return (
        lookup(
            candidate_ranks,
            _rank_products_by_peer_group(profiles, prior_weight),
            "peers",
            "place",
            how="inner",
        )
        .join(train_purchases, join_keys, "left_anti")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .join(test_purchases, join_keys, "left")
        .select(
            "outlet_id",
            col("rank_no").cast("long").alias("rank_no"),
            "product",
            "score",
            coalesce("bought_later", lit(False)).alias("bought_later"),
        )
    )


def run_sku_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend five new products per outlet with April to June purchases; test on later months."""
    order_lines = load_order_lines(read_raw(spark, source, "order_lines"))
    return recommend_skus(order_lines)


def _count_items_by_type(items: DataFrame) -> DataFrame:
    """Count tagged outlets per item and ``candidate`` type, and add each type's total purchases."""
    type_window = Window.partitionBy("candidate")
    return (
        items.filter(col("outlet_type") != UNTAGGED)
        .groupBy("product", col("outlet_type").alias("candidate"))
        .agg(count("*").alias("buyers"))
        .withColumn(
            "type_purchases",
            F.sum(when(col("product") == "", 0).otherwise(col("buyers"))).over(
                type_window
            ),
        )
    )


def infer_outlet_types(
    outlets: DataFrame, order_lines: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Return the ``predicted_type`` of every master outlet with a purchase in ``order_lines``.

    The model is multinomial naive Bayes over an outlet's distinct products. It is count-based, so
    subtracting an outlet's own counts gives an exact leave-one-out prediction for every tagged
    outlet. Only observed (product, type) pairs are joined; the contribution of unseen products to
    a type's score depends only on how many there are.
    """
    outlet_products = (
        filter_purchases(order_lines)
        .select("outlet_id", "product")
        .distinct()
        .groupBy("outlet_id")
        .agg(collect_list("product").alias("products"), count("*").alias("skus"))
    )
    buyers = materialize(
        outlets.select("outlet_id", "outlet_type").join(outlet_products, "outlet_id")
    )
    # Add a sentinel item '' to every outlet, which joins it to every type and carries the prior.
    items = buyers.withColumn("product", explode(array_append("products", ""))).drop(
        "products"
    )
    catalogue_size = items.agg((count_distinct("product") - 1).alias("catalogue"))
    type_counts = staged(
        attach_scalars(_count_items_by_type(items), catalogue_size), "type_counts"
    )
    own_count = (col("candidate") == col("outlet_type")).cast("int")
    smoothed_total = (
        col("type_purchases") - own_count * col("skus") + smoothing * col("catalogue")
    )
    base_score = ln(col("buyers") - own_count) - col("skus") * ln(smoothed_total)
    item_score = when(col("product") == "", base_score).otherwise(
        ln(1 + (col("buyers") - own_count) / smoothing)
    )
    # Sum scores as fixed-point integers (scaled by 1e6) so the result does not depend on row order.
    predictions = (
        lookup(items, type_counts, "product", how="inner")
        .filter(col("buyers") > own_count)
        .groupBy("outlet_id", "candidate")
        .agg(F.sum((1e6 * item_score).cast("long")).alias("score"))
        .groupBy("outlet_id")
        .agg(top_label_by("candidate", "score").alias("predicted_type"))
    )
    return buyers.drop("products").join(predictions, "outlet_id", "left")


def run_outlet_type_inference(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Predict each buying outlet's type from its purchases, alongside its type in the master."""
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    order_lines = read_lines(spark, source, months)
    return infer_outlet_types(outlets, order_lines)
