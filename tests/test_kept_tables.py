"""Tables kept by streams: right after every batch, after a batch that runs twice and after a failed snapshot."""

from __future__ import annotations

import os
from shoplens.sources import  read_table
from shoplens.streaming import jobs, kept, pipelines

BUILDERS = {
    "streaming_landing_bounce": pipelines.landing_bounce,
    "streaming_monthly_conversion": pipelines.monthly_conversion,
    "streaming_session_facts": pipelines.session_facts,
}


def test_reads_stay_small_and_pass_over_unfinished_folders(spark, scratch):
    schema = spark.createDataFrame([], "id bigint, value string").schema
    table = kept.KeptTable(spark, f"{scratch}/small", schema, ["id"])
    assert table.read().collect() == []
    for batch in range(kept.COMPACT_AFTER + 2):
        table.upsert(spark.createDataFrame([(0, str(batch)), (batch + 1, None)], schema), batch)
        table.compact(batch)
    # A snapshot and a batch whose writers died before the end.
    spark.createDataFrame([(0, "half")], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table.folder}/snapshot-90-dead"
    )
    os.makedirs(f"{table.folder}/changes-91-dead")
    newest = {row.id: row.value for row in table.read().collect()}
    assert newest == {0: str(kept.COMPACT_AFTER + 1)} | {i + 1: None for i in range(kept.COMPACT_AFTER + 2)}
    assert len(table.read().inputFiles()) <= 3 * spark.sparkContext.defaultParallelism
    assert {row.id: row.value for row in table.read(3).collect()} == {0: "3", 1: None, 2: None, 3: None, 4: None}
    assert [row.value for row in table.read(matching=spark.createDataFrame([(0,)], "id bigint")).collect()] == [newest[0]]


def test_session_facts_hold_no_state_in_memory(spark, data_dir, scratch):
    """State stores grow with every view ever seen; the rows of a session are looked up in a table instead."""
    folder = f"{scratch}/stateless"
    jobs.run_until_caught_up(spark, "streaming_session_facts", pipelines.session_facts, f"{data_dir}/sf0.001", folder=folder)
    assert os.path.isdir(f"{folder}/checkpoint/commits") and not os.path.exists(f"{folder}/checkpoint/state")


def test_many_keys_to_look_up_are_not_broadcast(spark, scratch, monkeypatch):
    monkeypatch.setattr(kept, "BROADCAST_ROWS", 10, raising=False)
    table = kept.KeptTable(spark, f"{scratch}/looked_up", spark.range(1).schema, ["id"])
    table.upsert(spark.range(50), 0)
    found = table.read(matching=spark.range(20, 40))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 20
