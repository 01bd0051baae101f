"""Laws of the warehouse jobs that no single SQL statement states."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starloom.plans import customers, delivery, facts, models
from starloom.plans.staging import staged_orders, upsert_latest
from starloom.session import materialize
from starloom.sources.tables import read_source


def keyed(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: [(x is None, str(x)) for x in t])


def test_as_of_fact_keeps_every_order_once(spark, sf0001):
    rebuilt = facts.fulfillment_fact_build(spark, sf0001)
    as_of = facts.fulfillment_fact_as_of(spark, sf0001)
    assert as_of.count() == as_of.select("order_id").distinct().count() == rebuilt.count()
    assert keyed(as_of, ["order_id"]) == keyed(rebuilt, ["order_id"])


def test_later_moves_never_change_earlier_links(spark, sf0001):
    orders = read_source(spark, sf0001, "order_feed")
    feed = read_source(spark, sf0001, "customer_feed")
    cut = dt.datetime(2018, 1, 1)
    early_dim = customers.replay_history(feed.where(F.col("extracted_at") < F.lit(cut)))
    full_dim = customers.replay_history(feed)
    early, _ = facts.fulfillment_fact(
        orders.where(F.col("extracted_at") < F.lit(cut)), feed.where(F.col("extracted_at") < F.lit(cut)), early_dim, as_of=True
    )
    full, _ = facts.fulfillment_fact(orders, feed, full_dim, as_of=True)
    before = early.where(F.col("order_purchase_date") < F.lit(dt.date(2017, 6, 1))).select("order_id", "customer_sk")
    joined = before.join(full.select("order_id", F.col("customer_sk").alias("later_sk")), "order_id")
    assert joined.count() > 0
    assert joined.where(F.col("customer_sk") != F.col("later_sk")).count() == 0


def test_incremental_fact_equals_rebuild_and_keeps_keys(spark, sf0001):
    merged = facts.fulfillment_fact_upsert(spark, sf0001)
    rebuilt = facts.fulfillment_fact_build(spark, sf0001)
    cols = [c for c in rebuilt.columns if c != "fulfillment_pk"]
    assert keyed(merged, cols) == keyed(rebuilt, cols)
    pks = [r[0] for r in merged.select("fulfillment_pk").collect()]
    assert len(pks) == len(set(pks))
    orders = read_source(spark, sf0001, "order_feed")
    feed = read_source(spark, sf0001, "customer_feed")
    before = F.col("extracted_at") < F.lit(facts.UPSERT_CUTOFF)
    dim = materialize(customers.initial_load(feed, customers.INITIAL_LOAD_TS))
    base, _ = facts.fulfillment_fact(orders.where(before), feed.where(before), dim)
    base = materialize(base)
    merged = facts.merge_fact_by_order(base, orders.where(~before), feed.where(~before), orders, feed, dim)
    merged = materialize(merged)
    assert keyed(merged, cols) == keyed(rebuilt, cols)
    touched = orders.where(~before).select("order_id").union(
        orders.join(feed.where(~before).select("customer_id"), "customer_id", "left_semi").select("order_id")
    )
    kept = base.join(touched, "order_id", "left_anti").select("order_id", "fulfillment_pk")
    assert kept.count() > 0
    assert kept.exceptAll(merged.select("order_id", "fulfillment_pk")).count() == 0


def test_split_batches_give_the_same_current_orders(spark, odd):
    feed = read_source(spark, odd, "order_feed")
    cuts = [dt.datetime(2017, 3, 1), dt.datetime(2018, 1, 1)]
    current = None
    lower = None
    for upper in [*cuts, None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (F.col("extracted_at") >= F.lit(lower))
        if upper is not None:
            cond = cond & (F.col("extracted_at") < F.lit(upper))
        current = upsert_latest(current, feed.where(cond))
        lower = upper
    assert keyed(current, feed.columns) == keyed(staged_orders(feed), feed.columns)


def test_dimension_as_of_has_one_version_per_person(spark, sf0001):
    snapshot = customers.dimension_as_of(spark, sf0001)
    per_person = snapshot.groupBy("customer_unique_id").count()
    assert per_person.where("count > 1").count() == 0
    feed = read_source(spark, sf0001, "customer_feed")
    late = feed.groupBy("customer_unique_id").agg(F.min("extracted_at").alias("m")).where(
        F.to_date("m") > F.lit(dt.date(2018, 1, 1))
    )
    assert snapshot.join(late, "customer_unique_id", "left_semi").count() == 0


def test_quantile_sketch_stays_within_one_percent_of_rank(spark, sf001):
    approx = {r.month: r for r in delivery.approx_delivery_quantiles(spark, sf001).collect()}
    values = defaultdict(list)
    orders = delivery.delivered_orders(read_source(spark, sf001, "order_feed"))
    for r in orders.select("month", "delivery_days").collect():
        values[r.month].append(r.delivery_days)
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[month].n_orders == n
        for q, got in ((0.5, approx[month].p50), (0.9, approx[month].p90), (0.99, approx[month].p99)):
            target = math.ceil(q * n)
            lo = [i + 1 for i, v in enumerate(vals) if v == got]
            assert lo, "the estimate must be an actual value"
            assert min(abs(r - target) for r in lo) <= max(1, 0.01 * n)


def _normal(s):
    return " ".join("".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch)).lower().split())


def test_city_variants_match_brute_force(spark, odd):
    feed = read_source(spark, odd, "customer_feed")
    cities = [r.customer_city for r in feed.select("customer_city").collect() if r.customer_city is not None]
    groups = defaultdict(Counter)
    for c in cities:
        groups[_normal(c)][c] += 1
    expected = sorted(
        (k, len(v), sum(v.values()), min(v, key=lambda s: (-v[s], s))) for k, v in groups.items() if len(v) > 1
    )
    got = keyed(customers.city_name_variants(spark, odd), ["normal_city", "n_variants", "n_rows", "canonical"])
    assert got == expected


def test_moves_report_matches_brute_force(spark, sf0001):
    dim = customers.history_dimension(spark, sf0001)
    by_person = defaultdict(list)
    for r in dim.collect():
        by_person[r.customer_unique_id].append(r)
    counts = defaultdict(lambda: [0, 0, 0])
    for versions in by_person.values():
        versions.sort(key=lambda r: (r.effective_date, r.customer_sk))
        for prev, cur in zip(versions, versions[1:]):
            c = counts[cur.effective_date.year]
            c[0] += 1
            c[1] += prev.customer_city != cur.customer_city
            c[2] += prev.customer_state != cur.customer_state
    expected = sorted((y, *c) for y, c in counts.items())
    got = keyed(customers.moves_per_year(dim), ["year", "n_new_versions", "n_city_changes", "n_state_changes"])
    assert got == expected


def test_delivery_model_beats_the_mean(spark, sf001):
    pred = models.delivery_days_model(spark, sf001)
    frame = models.delivery_training_frame(spark, sf001)
    mean = frame.where(F.col("purchase_ts") < F.lit(models.TRAINING_CUTOFF)).agg(F.avg("label")).first()[0]
    r = pred.join(frame, "order_id").agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("base"),
    ).first()
    assert r.mae <= 0.85 * r.base


def test_sales_fact_matches_sql_and_as_of_keys(spark, sf0001):
    from starloom.plans.catalog import PRODUCT_DIM_UPSERT_SQL, SELLER_DIM_UPSERT_SQL
    from starloom.plans.sqltext import LINES_CTE, STAGED_CUSTOMERS_CTE, VALID_ORDERS_CTE
    from tests.oracle import assert_same_rows, duckdb_result

    sql = f"""
    WITH {VALID_ORDERS_CTE}, {STAGED_CUSTOMERS_CTE}, {LINES_CTE},
    p AS ({PRODUCT_DIM_UPSERT_SQL}), s AS ({SELLER_DIM_UPSERT_SQL})
    SELECT l.order_id, l.order_item_id, p.product_sk, s.seller_sk,
           CAST(l.price AS DOUBLE) AS price, CAST(l.freight AS DOUBLE) AS freight_value,
           o.purchase_ts AS order_purchase_timestamp
    FROM lines_v l JOIN orders_v o USING (order_id) JOIN customers_v c ON c.customer_id = o.customer_id
    JOIN p USING (product_id) JOIN s USING (seller_id)
    """
    sales = facts.sales_fact_build(spark, sf0001)
    cols = ["order_id", "order_item_id", "product_sk", "seller_sk", "price", "freight_value", "order_purchase_timestamp"]
    assert_same_rows(sales.select(*cols), duckdb_result(sf0001, sql))
    assert sales.select("sales_pk").distinct().count() == sales.count()
    as_of = facts.fulfillment_fact_as_of(spark, sf0001).select("order_id", F.col("customer_sk").alias("f_sk"))
    linked = sales.join(as_of, "order_id")
    assert linked.count() > 0 and linked.where(F.col("customer_sk") != F.col("f_sk")).count() == 0


def test_a_later_move_leaves_earlier_years_alone(spark, sf0001):
    from starloom.operators.calendar import date_dimension

    orders = read_source(spark, sf0001, "order_feed")
    feed = read_source(spark, sf0001, "customer_feed")
    calendar = date_dimension(spark, facts.CALENDAR_START, facts.CALENDAR_END)

    def report(customer_rows):
        dim = customers.replay_history(customer_rows)
        fact, _ = facts.fulfillment_fact(orders, customer_rows, dim, as_of=True)
        return delivery.annual_report(fact, dim, calendar)

    # A made-up re-extract of one person, at a new address, after every other extract.
    mover = feed.orderBy("customer_unique_id").limit(1).select(
        F.lit("f" * 32).alias("customer_id"),
        "customer_unique_id",
        F.lit("99999").alias("customer_zip_code_prefix"),
        F.lit("nowhere").alias("customer_city"),
        F.lit("ZZ").alias("customer_state"),
        F.lit("2019-06-01 03:00:00").cast("timestamp_ntz").alias("extracted_at"),
    )
    before = report(feed)
    after = report(feed.unionByName(mover))
    cols = ["year_actual", "customer_state", "n_orders", "avg_delivery_days"]
    assert keyed(before, cols) == keyed(after, cols)
    dim_after = customers.replay_history(feed.unionByName(mover))
    assert dim_after.where(F.col("customer_state") == "ZZ").count() == 1


def test_version_deliveries_match_brute_force(spark, sf0001):
    fact = facts.fulfillment_fact_as_of(spark, sf0001)
    dim = customers.history_dimension(spark, sf0001)
    days = defaultdict(list)
    for r in fact.collect():
        days[r.customer_sk].append(r.delivery_actual_days)
    versions = defaultdict(list)
    for r in dim.collect():
        versions[r.customer_unique_id].append(r)
    expected = []
    for person, vs in versions.items():
        vs.sort(key=lambda r: (r.effective_date, r.customer_sk))
        prev = None
        for v in vs:
            d = days.get(v.customer_sk, [])
            mean = sum(d) / len(d) if d else None
            if d:
                expected.append((v.customer_sk, person, v.customer_city, v.customer_state, len(d), mean, prev))
            prev = mean
    got = sorted(tuple(r) for r in delivery.version_deliveries(fact, dim).collect())
    assert len(got) == len(expected)
    for a, b in zip(got, sorted(expected, key=lambda t: t[0])):
        assert a[:5] == b[:5]
        assert math.isclose(a[5], b[5]) and ((a[6] is None and b[6] is None) or math.isclose(a[6], b[6]))
