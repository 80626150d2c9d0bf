"""Sales analysis by product, category, division and channel, plus market basket analysis."""

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    first,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_multiply,
    when,
)

from beatledger.functions.calendar import REPORTING_MONTHS
from beatledger.functions.cells import UNASSIGNED, UNCATEGORISED, UNMAPPED, fill_blank
from beatledger.functions.measures import pct, safe_divide, total
from beatledger.functions.ordering import ROW_ORDER, first_row_aggs
from beatledger.jobs.loading import load_outlets, read_lines
from beatledger.operators.relational import (
    cast_decimals_to_double,
    attach_scalars,
    densify,
    lookup,
    rank_axis,
    salted_join,
    distinct_count_slot,
    sum_slots,
    top_n,
)
from beatledger.sinks.store import save_table
from beatledger.sources.landed import read_raw
from beatledger.workspace import materialize, staged

# Categories beyond this rank are rolled up into one row and excluded from whitespace analysis.
MAX_LISTED_CATEGORIES = 18

_LINE_GROUP_KEYS = ("product", "category", "division", "outlet_type")

_MATRIX_MEASURES = ("cat_net", "cat_outlets", "net", "share_pct", "outlets")
MATRIX_COLUMNS = ("category", "zone_name", "cat_rank", *_MATRIX_MEASURES)

ALL_MONTHS = "All"

# 2**14 registers: at most about 16 kB per sketch, with a standard error below 1%.
HLL_LG_CONFIG_K = 14


def filter_product_lines(lines: DataFrame) -> DataFrame:
    """Keep order lines with a product, including samples and returns, and fill blank labels."""
    line_count = (
        col("line_count") if "line_count" in lines.columns else lit(1).cast("long")
    )
    return lines.filter(col("product") != "").withColumns(
        {
            "category": fill_blank(col("category"), UNCATEGORISED),
            "division": fill_blank(col("division"), UNASSIGNED),
            "line_count": line_count,
        }
    )


def prune_order_lines(lines: DataFrame) -> DataFrame:
    """Keep only the rows and columns needed by the product and zone analyses.

    Lines with no product and no value, such as no-sale visits, do not affect those results.
    """
    relevant_lines = lines.filter((col("product") != "") | (col("net") != 0))
    return relevant_lines.select(
        *_LINE_GROUP_KEYS, *ROW_ORDER, "zone_name", "outlet_id", "net", "qty"
    )


def preaggregate_order_lines(lines: DataFrame) -> DataFrame:
    """Pre-aggregate order lines for analyses that do not depend on outlet, zone or row order.

    Grouping by outlet and product is not worth the shuffle, as it barely reduces the row count.
    """
    return lines.groupBy(*_LINE_GROUP_KEYS).agg(
        F.sum("net").alias("net"),
        F.sum("qty").alias("qty"),
        count("*").alias("line_count"),
    )


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Keep order lines with an outlet ID, a product and a positive net value."""
    return lines.filter(
        col("outlet_id").isNotNull() & (col("product") != "") & (col("net") > 0)
    )


def product_categories(product_lines: DataFrame) -> DataFrame:
    """Return each product's category, taken from its first order line.

    Taking the minimum row number per file and category first is a cheap hash aggregate that leaves
    very few rows to sort.
    """
    return (
        product_lines.groupBy("product", "category", "src_file")
        .agg(F.min("src_row").alias("src_row"))
        .groupBy("product")
        .agg(*first_row_aggs("category"))
    )


def product_sales(product_lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate sales, quantity, outlet reach and line count per ``product_categories`` row."""
    per_slot = product_lines.groupBy(
        "product", distinct_count_slot(product_lines, "outlet_id")
    ).agg(
        F.sum("net").alias("net"),
        F.sum("qty").alias("qty"),
        size(collect_set("outlet_id")).alias("outlets"),
        F.sum("line_count").alias("line_count"),
    )
    return categories.join(sum_slots(per_slot, "product"), "product")


def run_product_sales(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return the category, sales, quantity and outlet reach of each product."""
    lines = read_lines(spark, source, months)
    product_lines = filter_product_lines(lines)
    sales = product_sales(product_lines, product_categories(product_lines))
    return cast_decimals_to_double(sales)


def product_rankings(
    sales: DataFrame, top: int = 20, tail: int = 20, catalogue: int = 250
) -> DataFrame:
    """Rank ``product_sales`` into top, tail and catalogue lists; the last two require net > 0."""
    positive_sales = sales.filter(col("net") > 0)
    rankings = {
        "top": top_n(sales, top, desc("net"), "product"),
        "tail": top_n(positive_sales, tail, "net", "product"),
        "catalogue": top_n(positive_sales, catalogue, desc("net"), "product"),
    }
    labelled_dfs = [
        df.select(lit(name).alias("list_name"), "rank_no", *sales.columns)
        for name, df in rankings.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def run_product_rankings(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return the top 20 and bottom 20 products by sales, and a catalogue of the top 250."""
    lines = read_lines(spark, source, months)
    product_lines = filter_product_lines(lines)
    sales = product_sales(product_lines, product_categories(product_lines))
    return cast_decimals_to_double(product_rankings(sales))


def catalogue_health(product_lines: DataFrame) -> DataFrame:
    """Count categories, and products with and without positive net sales."""
    totals = product_lines.groupingSets(
        [["category"], ["product"]], "category", "product"
    ).agg(F.sum("net").alias("net"))
    return totals.agg(
        count("category").alias("cat_count"),
        count(when(col("net") > 0, col("product"))).alias("sku_selling"),
        count(when(col("net") <= 0, col("product"))).alias("sku_dead"),
    )


def run_catalogue_health(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Count categories, and products with and without positive net sales."""
    lines = read_lines(spark, source, months)
    product_lines = filter_product_lines(lines)
    return catalogue_health(product_lines)


def division_sales(product_lines: DataFrame) -> DataFrame:
    """Rank product divisions by net sales."""
    sales = product_lines.groupBy("division").agg(F.sum("net").alias("net"))
    return rank_axis(sales, desc("net"), "division").select(
        "division", "rank_no", "net"
    )


def run_division_sales(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Rank product divisions by net sales."""
    lines = read_lines(spark, source, months)
    product_lines = filter_product_lines(lines)
    return cast_decimals_to_double(division_sales(product_lines))


def channel_category_sales(
    product_lines: DataFrame, outlets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales by outlet master channel and category; unmatched outlets are ``UNMAPPED``.

    Pre-aggregating by outlet and category keeps a catch-all outlet from skewing the join.
    """
    per_outlet = product_lines.groupBy(*by, "outlet_id", "category").agg(
        F.sum("net").alias("net"),
        F.sum("qty").alias("qty"),
        count("*").alias("line_count"),
    )
    channels = outlets.filter(col("outlet_id").isNotNull()).select(
        *by, "outlet_id", "channel"
    )
    return (
        lookup(per_outlet, channels, *by, "outlet_id")
        .fillna({"channel": UNMAPPED})
        .groupBy(*by, "channel", "category")
        .agg(
            F.sum("net").alias("net"),
            F.sum("qty").alias("qty"),
            F.sum("line_count").alias("line_count"),
            count("outlet_id").alias("outlets"),
        )
    )


def run_channel_category_sales(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Aggregate sales by outlet master channel and category."""
    lines = read_lines(spark, source, months)
    product_lines = filter_product_lines(lines)
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    return cast_decimals_to_double(channel_category_sales(product_lines, outlets))


def _sales_measures(outlets: Column) -> list[Column]:
    """Build sales and outlet count aggregates; only ``booked`` includes lines without a product."""
    return [
        F.sum("net").alias("booked"),
        total("net", where=col("category") != "").alias("net"),
        outlets.alias("outlets"),
    ]


def _categorised_lines(lines: DataFrame) -> DataFrame:
    """Fill blank categories, and clear the category and outlet ID on lines without a product."""
    return lines.select(
        "zone_name",
        "net",
        when(col("product") == "", "")
        .otherwise(fill_blank(col("category"), UNCATEGORISED))
        .alias("category"),
        when(col("product") == "", None).otherwise(col("outlet_id")).alias("outlet_id"),
    )


def zone_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sales and distinct buying outlets by the zone recorded on the order lines."""
    measures = _sales_measures(count_distinct("outlet_id"))
    return _categorised_lines(lines).groupBy("zone_name").agg(*measures)


def sales_cube(lines: DataFrame) -> DataFrame:
    """Aggregate sales and buying outlets by category and zone, with subtotals, in a single pass.

    A null key marks a subtotal over that dimension, so rows with a null category match
    ``zone_sales``. The result is materialized because it is small and read several times.
    """
    keys = ["category", "zone_name"]
    partial_aggs = (
        _categorised_lines(lines)
        .groupBy(*keys, distinct_count_slot(lines, "outlet_id"))
        .agg(F.sum("net").alias("net"), collect_set("outlet_id").alias("buyers"))
    )
    grouping_sets = [[*keys, "slot"], ["category", "slot"], ["zone_name", "slot"]]
    buyer_count = size(array_distinct(flatten(collect_list("buyers"))))
    per_slot = partial_aggs.groupingSets(grouping_sets, *keys, "slot").agg(
        *_sales_measures(buyer_count)
    )
    return materialize(sum_slots(per_slot, *keys))


def zone_totals(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Filter ``zone_sales`` to mapped zones with positive booked value, ranked by outlet count."""
    outlet_counts = (
        outlets.filter(col("zone_name") != UNMAPPED)
        .groupBy("zone_name")
        .agg(count("*").alias("n"))
    )
    active_zones = outlet_counts.join(sales.filter(col("booked") > 0), "zone_name")
    ranked = rank_axis(active_zones, desc("n"), "zone_name", name="zone_rank")
    return ranked.select("zone_name", "zone_rank", "net", "outlets")


def run_zone_totals(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return sales and buying outlets for zones with sales, ranked by outlet master count."""
    lines = read_lines(spark, source, months)
    sales = zone_sales(lines)
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    return cast_decimals_to_double(zone_totals(sales, outlets))


def category_zone_matrix(cube: DataFrame, outlets: DataFrame) -> DataFrame:
    """Build a dense category-by-zone matrix of sales, share and outlet reach from ``sales_cube``.

    Only mapped zones with sales appear, but category totals include all zones. Missing cells are
    zero-filled. Returns ``MATRIX_COLUMNS`` plus ``zone_rank``, ``zone_net`` and ``national_net``.
    """
    zones = zone_totals(cube.filter(col("category").isNull()), outlets).select(
        "zone_name", "zone_rank", col("net").alias("zone_net")
    )
    categories = cube.filter(
        col("zone_name").isNull() & (col("category") != "")
    ).select(
        "category",
        col("net").alias("cat_net"),
        col("outlets").alias("cat_outlets"),
        F.sum("net").over(Window.partitionBy()).alias("national_net"),
    )
    ranked = rank_axis(categories, desc("cat_net"), "category", name="cat_rank")
    return (
        densify(ranked, materialize(zones), "zone_rank")
        .join(cube.drop("booked"), ["category", "zone_name"], "left")
        .fillna(0, ["net", "outlets"])
        .withColumn("share_pct", pct("net", "zone_net"))
    )


def run_category_zone_matrix(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return sales, share and outlet reach for each category in each zone with sales."""
    lines = read_lines(spark, source, months)
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    matrix = category_zone_matrix(sales_cube(lines), outlets)
    return cast_decimals_to_double(matrix.select(*MATRIX_COLUMNS))


def category_tail_rollup(
    matrix: DataFrame, product_lines: DataFrame, listed: int = MAX_LISTED_CATEGORIES
) -> DataFrame:
    """Roll up all categories outside the top ``listed`` into a single "other" category.

    Distinct counts are not additive, so its outlet total is recomputed from ``product_lines`` and
    its per-zone outlet counts are set to 0. Its shares are the sums of the rolled-up shares.
    """
    matrix = materialize(matrix)
    tail_rows = matrix.filter(col("cat_rank") > listed)
    top_rows = matrix.filter(col("cat_rank") <= listed)
    # Safe to broadcast: at most ``listed`` rows.
    top_categories = broadcast(
        top_rows.filter(col("zone_rank") == 1).select("category")
    )
    tail_reach = product_lines.join(top_categories, "category", "left_anti").agg(
        count_distinct("outlet_id").alias("cat_outlets")
    )
    tail_rollup = tail_rows.groupBy("zone_name").agg(
        lit(listed + 1).cast("long").alias("cat_rank"),
        concat(lit("All other categories ("), count("*"), lit(")")).alias("category"),
        F.sum("cat_net").alias("cat_net"),
        F.sum("net").alias("net"),
        F.sum("share_pct").alias("share_pct"),
        lit(0).cast("long").alias("outlets"),
    )
    return top_rows.select(
        "cat_rank", "zone_name", "category", *_MATRIX_MEASURES
    ).unionByName(attach_scalars(tail_rollup, tail_reach))


def run_category_tail_rollup(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return the category-by-zone matrix with categories outside the top 18 rolled up into one."""
    lines = read_lines(spark, source, months)
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    matrix = category_zone_matrix(sales_cube(lines), outlets)
    product_lines = filter_product_lines(lines)
    return cast_decimals_to_double(category_tail_rollup(matrix, product_lines))


def category_whitespace(
    matrix: DataFrame,
    listed: int = 24,
    max_categories: int = MAX_LISTED_CATEGORIES,
    min_national_share: float = 1.5,
    min_zone_share: float = 3.0,
    min_gap: float = 1.5,
) -> DataFrame:
    """Find categories whose share of a sufficiently large zone is below their national share.

    ``upside`` is the extra sales the zone would make at the national share. It is a lead for the
    sales team, not a forecast. The gap is the unrounded national share minus the rounded zone share
    from the matrix.
    """
    gaps = (
        matrix.filter((col("cat_rank") <= max_categories) & (col("national_net") != 0))
        .filter(
            safe_divide(100 * col("zone_net"), "national_net")
            >= Decimal(str(min_zone_share))
        )
        .withColumn("national", safe_divide(100 * col("cat_net"), "national_net"))
        .filter(
            (col("national") >= Decimal(str(min_national_share)))
            & (col("national") > col("share_pct") + Decimal(str(min_gap)))
        )
    )
    # Multiply before dividing to keep rounding ties exact, with a fallback on decimal overflow.
    expected_net = coalesce(
        try_multiply("zone_net", "cat_net") / col("national_net"),
        col("zone_net") * col("national") / 100,
    )
    upside = bround(expected_net - col("zone_net") * col("share_pct") / 100)
    with_upside = gaps.withColumn("upside", upside)
    return top_n(with_upside, listed, desc("upside"), "cat_rank", "zone_rank").select(
        "category",
        "zone_name",
        "rank_no",
        col("share_pct").alias("zone_share"),
        bround("national", 1).alias("national_share"),
        bround(col("national") - col("share_pct"), 1).alias("gap"),
        "net",
        "outlets",
        "upside",
    )


def run_category_whitespace(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return the top 24 gaps between a category's national and zone share, ranked by upside."""
    lines = read_lines(spark, source, months)
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    matrix = category_zone_matrix(sales_cube(lines), outlets)
    return cast_decimals_to_double(category_whitespace(matrix))


def category_by_outlet_type(
    product_lines: DataFrame,
    outlets: DataFrame,
    max_categories: int = 8,
    max_types: int = 7,
) -> DataFrame:
    """Return zero-filled sales of the top categories in the master's most common outlet types.

    Sales are attributed to the outlet type recorded on the order line.
    """
    sales = product_lines.groupBy("category", "outlet_type").agg(
        F.sum("net").alias("net")
    )
    category_totals = sales.groupBy("category").agg(F.sum("net").alias("size"))
    top_categories = top_n(
        category_totals, max_categories, desc("size"), "category", name="cat_rank"
    )
    type_counts = outlets.groupBy("outlet_type").agg(count("*").alias("n"))
    top_types = top_n(
        type_counts, max_types, desc("n"), "outlet_type", name="type_rank"
    )
    return (
        densify(top_categories, top_types, "type_rank")
        .join(sales, ["category", "outlet_type"], "left")
        .select(
            "category",
            "outlet_type",
            "cat_rank",
            "type_rank",
            coalesce("net", lit(0)).alias("net"),
        )
    )


def run_category_by_outlet_type(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return sales of the top eight categories in the seven most common outlet types."""
    lines = read_lines(spark, source, months)
    product_lines = filter_product_lines(lines)
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    return cast_decimals_to_double(category_by_outlet_type(product_lines, outlets))


def _find_frequent_extensions(
    projections: DataFrame, min_support_count: int
) -> DataFrame:
    """Return each itemset's frequent one-product extensions and their support counts."""
    return (
        projections.select("products", explode("rest").alias("added"), "weight")
        .groupBy("products", "added")
        .agg(F.sum("weight").alias("baskets"))
        .filter(col("baskets") >= min_support_count)
        .groupBy("products")
        .agg(collect_list(struct("added", "baskets")).alias("next"))
    )


def _extend_projections(projections: DataFrame) -> DataFrame:
    """Extend each prefix by one product, skipping extensions that leave an empty suffix."""
    return (
        projections.filter(size("rest") > 1)
        .select(
            "*",
            posexplode(F.slice("rest", 1, size("rest") - 1)).alias("place", "added"),
        )
        .groupBy(
            array_append("products", col("added")).alias("products"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _iter_frequent_itemsets(
    baskets: DataFrame, min_support_count: int
) -> Iterator[DataFrame]:
    """Yield ``_find_frequent_extensions`` for prefixes of size 1, 2, ... until none can grow.

    Itemsets are extended one product at a time, in name order, since every subset of a frequent
    itemset is also frequent. Each itemset has a *projection*: the suffixes after its last product
    in the baskets that contain it, with identical suffixes merged into one weighted row. All
    itemsets of one size are extended in the same pass, and a projection's rows can span partitions,
    so popular products do not cause skew.

    Spark's built-in FP-growth is not used: it serialises its prefix trees recursively, and a single
    basket of a few hundred products overflows the executor's stack.
    """
    projections = baskets
    while True:
        projections = staged(_extend_projections(projections), "projections")
        frequent = staged(
            _find_frequent_extensions(projections, min_support_count), "frequent_sets"
        )
        yield frequent
        # A larger itemset requires at least two frequent extensions of the same prefix.
        extendable = frequent.filter(size("next") > 1)
        if extendable.isEmpty():
            return
        projections = salted_join(
            projections, extendable, "products", spread_by="rest"
        ).select(
            "products", array_intersect("rest", "next.added").alias("rest"), "weight"
        )


def mine_frequent_itemsets(
    product_lines: DataFrame, min_baskets: int = 5, min_share: float = 0.002
) -> DataFrame:
    """Find frequent itemsets of two or more products bought in the same visit, with their lift.

    Products are deduplicated per basket, so basket size is bounded by the catalogue size. Lift is
    the ratio of observed support to the support expected if the products sold independently.
    """
    baskets = staged(
        product_lines.filter(col("visit_id").isNotNull() & (col("net") > 0))
        .groupBy("visit_id")
        .agg(sort_array(collect_set("product")).alias("rest"))
        .groupBy("rest")
        .agg(
            count("*").alias("weight"), array().cast("array<string>").alias("products")
        ),
        "baskets",
    )
    basket_count = baskets.select(total("weight")).first()[0]
    min_support_count = max(
        min_baskets, math.ceil(Fraction(str(min_share)) * basket_count)
    )
    itemsets = reduce(
        DataFrame.unionByName, _iter_frequent_itemsets(baskets, min_support_count)
    ).select("products", inline("next"))
    itemsets = itemsets.select(
        array_append("products", col("added")).alias("products"), "baskets"
    )
    # At most (mean basket size / ``min_share``) products are frequent, regardless of data volume.
    item_counts = _find_frequent_extensions(baskets, min_support_count).agg(
        first("next").alias("alone")
    )

    def divide_by_item_support(acc: Column, product: Column) -> Column:
        position = array_position("alone.added", product).cast("int")
        return acc * basket_count / element_at("alone.baskets", position)

    lift = aggregate("products", col("baskets") / basket_count, divide_by_item_support)
    return attach_scalars(itemsets, item_counts).select(
        "products", size("products").alias("set_size"), "baskets", lift.alias("lift")
    )


def run_frequent_baskets(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return the sets of products frequently ordered in the same visit, with their lift."""
    lines = read_lines(spark, source, months)
    product_lines = filter_product_lines(lines)
    return mine_frequent_itemsets(product_lines)


def reach_sketches(
    product_lines: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    """Build a HyperLogLog sketch of buying outlets and a line count per product and month."""
    return product_lines.groupBy("product", "period_name").agg(
        count("*").alias("line_count"),
        hll_sketch_agg("outlet_id", lg_config_k).alias("sketch"),
    )


def estimate_product_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct outlets per product and month, and across months by merging sketches."""
    overall = sketches.groupBy("product").agg(
        lit(ALL_MONTHS).alias("period_name"),
        F.sum("line_count").alias("line_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    # Union each sketch with itself, because an unmerged sketch's estimate depends on input order.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return sketches.unionByName(overall).select(
        "product", "period_name", "line_count", estimate.alias("outlets_estimate")
    )


def run_approx_product_reach(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: Sequence[str] = REPORTING_MONTHS,
) -> DataFrame:
    """Save a sketch of buying outlets per product and month, then estimate reach from them."""
    lines = read_lines(spark, source, months)
    product_lines = filter_product_lines(lines)
    sketches = reach_sketches(product_lines)
    return estimate_product_reach(save_table(sketches, "reach_sketches", output))
