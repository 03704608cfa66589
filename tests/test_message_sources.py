"""Message streams over single files and folders, strict parsing, and full console output."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from sensorlake.functions.text_casts import text_to_int
from sensorlake.operators.decode import decode_readings
from sensorlake.sources.tables import message_stream, sensor_messages
from sensorlake.streaming.sinks import print_batch


def test_stream_reads_one_file_and_a_folder_alike(spark, sf0001, tmp_path):
    table = sensor_messages(spark, sf0001)
    table.repartition(3).write.parquet(str(tmp_path / "parts" / "sensor_messages.parquet"))
    for name, folder in (("one", sf0001), ("many", str(tmp_path / "parts"))):
        q = (message_stream(spark, folder, max_files_per_trigger=1).writeStream.format("parquet")
             .option("path", str(tmp_path / name)).option("checkpointLocation", str(tmp_path / f"{name}-state"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        assert spark.read.parquet(str(tmp_path / name)).count() == table.count()


def test_print_batch_shows_every_record_from_its_task(spark, tmp_path):
    def line(text: str) -> None:
        with open(tmp_path / f"task-{TaskContext.get().partitionId()}", "a") as console:
            console.write(text + "\n")

    print_batch(spark.range(0, 50, 1, 3).select(F.concat(F.lit("record-"), "id")), 7, line)
    consoles = [p.read_text().splitlines() for p in tmp_path.iterdir()]
    assert len(consoles) == 3 and sorted(sum(consoles, [])) == sorted(f"batch 7 | record-{k}" for k in range(50))


def test_whole_ids_are_not_rounded(spark):
    texts = ["3", "3.0", " 3.000 ", "3.00000000001", "1e-20", "3.00000000000000000001", "3e2", "9e10", "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text_to_int(F.col("t"))).collect()
    assert [r[0] for r in rows] == [3, 3, 3, None, None, None, 300, None, None]


def test_single_quoted_payload_is_not_json(spark):
    rows = [(1, 0, None, b"{'sensor_id': 3}"), (2, 0, None, b'{"sensor_id": 3}')]
    messages = spark.createDataFrame(rows, "msg_offset long, topic_partition int, broker_time timestamp, payload binary")
    assert {r.msg_offset: r.sensor_id for r in decode_readings(messages).collect()} == {1: None, 2: 3}
