"""Payload decoding on hand-built records (made up for the tests)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.operators.decode import decode_readings, encode_readings

PAYLOADS = [
    (1, b'{"sensor_id": 3, "temperature": 25.41, "humidity": 50.2, "timestamp": "2026-03-05 10:11:12"}'),
    (2, b'{"timestamp":"2026-03-05 10:11:12","humidity":50.2,"temperature":25.41,"sensor_id":3,"fw":"x"}'),
    (3, b'{"sensor_id": "3", "temperature": "25.4", "humidity": 50, "timestamp": 1772000000}'),
    (4, b'{"sensor_id": 3.0, "temperature": NaN, "humidity": null, "timestamp": " 2026-03-05 10:11:12 "}'),
    (5, b'{"sensor_id": 3.5, "temperature": -273.15}'),
    (6, b'{"sensor_id": 99999999999, "humidity": 127}'),
    (7, b'{"sensor_id": 7, "temperat'),
    (8, b'[{"sensor_id": 7}]'),
    (9, b'"just a string"'),
    (10, b"null"),
    (11, b""),
    (12, b"  "),
    (13, b"\xff\xfe\x00t\x00e"),
    (14, None),
    (15, b'{"Sensor_ID": 5, "sensor_id": 6}'),
    (16, b'{"sensor_id": 3} trailing'),
    (17, b"{'sensor_id': 3}"),
    (18, b'{"sensor_id": 3}, {"sensor_id": 4}'),
    (19, b'{"sensor_id": 3}]'),
    (20, b'{"sensor_id": 8, "temperature": "NaN", "humidity": "Infinity"}'),
    (21, b'{"sensor_id": 9, "temperature": true, "humidity": [1.5], "timestamp": {"a": 1}}'),
]


def decoded(spark):
    df = spark.createDataFrame(PAYLOADS, "msg_offset bigint, payload binary")
    return {r.msg_offset: r for r in decode_readings(df, keep=["msg_offset"], with_object_flag=True).collect()}


def test_decode_cases(spark):
    d = decoded(spark)
    assert tuple(d[1])[1:5] == (3, 25.41, 50.2, "2026-03-05 10:11:12")
    assert tuple(d[2])[1:5] == (3, 25.41, 50.2, "2026-03-05 10:11:12")
    assert tuple(d[20])[1:5] == (8, None, None, None)
    assert tuple(d[21])[1:5] == (9, None, None, None)
    assert (d[3].sensor_id, d[3].temperature, d[3].humidity, d[3].timestamp) == (None, None, 50.0, None)
    assert d[4].sensor_id is None and d[4].temperature != d[4].temperature and d[4].humidity is None
    assert d[4].timestamp == " 2026-03-05 10:11:12 "
    assert (d[5].sensor_id, d[5].temperature) == (None, -273.15)
    assert (d[6].sensor_id, d[6].humidity) == (None, 127.0)
    for k in (7, 8, 9, 10, 11, 12, 13, 14, 16, 17, 18, 19):
        assert (d[k].sensor_id, d[k].temperature, d[k].humidity, d[k].timestamp) == (None,) * 4, k
        assert d[k].is_object is False, k
    assert d[15].sensor_id == 6
    assert all(d[k].is_object for k in (1, 2, 3, 4, 5, 6, 15))
    assert len(d) == len(PAYLOADS)


def test_encode_round_trip(spark):
    df = spark.createDataFrame(PAYLOADS, "msg_offset bigint, payload binary")
    dec = decode_readings(df)
    back = decode_readings(encode_readings(dec).withColumnRenamed("value", "payload"))
    assert dec.exceptAll(back).isEmpty() and back.exceptAll(dec).isEmpty()
    empty = encode_readings(dec).where("msg_offset = 7").select(F.col("value").cast("string")).first()[0]
    assert empty == "{}"


readings = st.tuples(
    st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    st.one_of(st.none(), st.floats(allow_infinity=False, width=64)),
    st.one_of(st.none(), st.floats(allow_infinity=False, width=64)),
    st.one_of(st.none(), st.text(max_size=20)),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(readings, min_size=1, max_size=20))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "msg_offset bigint, sensor_id int, temperature double, humidity double, timestamp string")
    back = decode_readings(encode_readings(df).withColumnRenamed("value", "payload"))
    assert df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()
