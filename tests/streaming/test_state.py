from curul.streaming.inbox import Inbox
from curul.streaming.marks import start_attendance_metrics
from tests.raw_folders import write_raw_table

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_local_stream_defaults_to_one_state_partition_per_core(
    spark, configure, warehouse, tmp_path
):
    configure({SHUFFLE_PARTITIONS_KEY: None})
    write_raw_table(
        tmp_path / "acta_congresista.parquet" / "0.parquet",
        "acta_congresista",
        [{"tipo": "asistencia"}],
    )
    query = start_attendance_metrics(Inbox(spark, str(tmp_path)), warehouse)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
    assert SHUFFLE_PARTITIONS_KEY not in spark.conf.getAll
