"""Properties that must hold whatever the data and however it is partitioned."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from deliverylake.functions.columns import round_half_ceiling
from deliverylake.operators.keys import with_dense_key

ids = st.lists(st.text(alphabet="OM-0123456789", min_size=1, max_size=6), min_size=1, max_size=40, unique=True)


@settings(max_examples=12, deadline=None)
@given(values=ids, partitions=st.integers(min_value=1, max_value=6))
def test_dense_keys_are_the_sorted_rank_for_any_partitioning(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "id string").repartition(partitions)
    got = {r.id: r.k for r in with_dense_key(df, ["id"], "k", partitions=partitions).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}


@settings(max_examples=10, deadline=None)
@given(cents=st.lists(st.integers(min_value=-100_000, max_value=100_000), min_size=1, max_size=20))
def test_half_up_rounding_of_exact_halves(spark, cents):
    # values with at most three decimals, many of them exact halves at one place
    values = [c / 200 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round_half_ceiling("x", 1).alias("r")).collect()]
    for v, r in zip(values, got):
        exact = Decimal(v).quantize(Decimal("0.0001"))
        shifted = (exact * 10 + Decimal("0.5")).to_integral_value(rounding="ROUND_FLOOR") / 10  # floor(10x + 1/2) / 10
        assert abs(r - float(shifted)) < 1e-9


def test_silver_loads_do_not_depend_on_row_order_or_partitioning(spark, odd_root):
    from pyspark.sql import functions as F

    from deliverylake.sources import ingest
    from deliverylake.sources.raw import read_raw
    loads = {"order_feed": ingest.ingest_orders, "menu_dump": ingest.ingest_menu_items,
             "driver_roster": ingest.ingest_drivers, "restaurant_reports": ingest.ingest_restaurant_reports,
             "weather_readings": ingest.ingest_weather}
    for table, load in loads.items():
        raw = read_raw(spark, odd_root, table)
        shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
        a, b = load(raw), load(shuffled)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0, table
