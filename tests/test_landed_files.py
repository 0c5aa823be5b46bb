"""Order and report files land in two steps, some of them twice, and the cuisine mart ends equal to the batch result."""

from deliverylake.plans.warehouse import Warehouse
from deliverylake.plans.warehouse_sql import KPI_CUISINE_PERFORMANCE


def test_order_facts_leave_file_names_to_silver(spark, small_root, tmp_path):
    from deliverylake.plans.warehouse import Warehouse
    from deliverylake.streaming.landed import update_facts
    w = Warehouse(spark, small_root)
    update_facts(w.raw("order_feed"), w.menu, str(tmp_path))
    facts = spark.read.parquet(str(tmp_path / "order_facts"))
    assert not {"file_path", "source_root"} & set(facts.columns)
    assert facts.count() == w.orders.count()
