from regledger.schema import HISTORY_SCHEMA, SNAPSHOT_SCHEMA
from regledger.sources.catalog import tables_init


def test_tables_init_creates_typed_tables_once(spark, workdir):
    tables_init(spark, workdir, "t_stage", "t_hist")
    assert spark.table("t_stage").schema.simpleString() == SNAPSHOT_SCHEMA.simpleString()
    assert spark.table("t_hist").schema.simpleString() == HISTORY_SCHEMA.simpleString()
    spark.createDataFrame([], SNAPSHOT_SCHEMA).write.insertInto("t_stage")
    tables_init(spark, workdir, "t_stage", "t_hist")  # existing tables are left alone
    assert spark.table("t_hist").count() == 0
    spark.sql("DROP TABLE t_stage")
    spark.sql("DROP TABLE t_hist")
