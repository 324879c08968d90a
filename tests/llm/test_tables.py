from oddbeat.llm.tables import read_corpus_table, repartition_small_scan
from tests.support.compare import get_executed_plan


def test_repartitions_only_small_scans(spark, small_dir):
    assert "Exchange" in get_executed_plan(
        repartition_small_scan(read_corpus_table(spark, small_dir, "documents"))
    )
    assert "Exchange" not in get_executed_plan(
        repartition_small_scan(spark.range(10**9))
    )
