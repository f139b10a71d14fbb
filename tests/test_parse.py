"""Decoding of sensor-csv lines and JSON readings."""

import math

from skein.sources.messages import decode_json_readings, parse_sensor_csv


def _csv(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset long, value string")
    return {r.msg_offset: r for r in parse_sensor_csv(df, keep=("msg_offset",)).collect()}


def test_csv_good_and_bad(spark):
    values = [
        "sensor_1,1748851200,35.8",      # plain
        "sensor_1,1748851200, 35.8\r",   # blanks and CR around temp
        "sensor_1,1748851200,35.8,C",    # extra field ignored
        " Sensor_1 ,7,-3",               # id kept as written
        ",7,1e2",                         # empty id, exponent
        "sensor_1,1748851200",           # two fields
        "sensor_1, 1748851200,35.8",     # blank before ts
        "sensor_1,t1748851200,35.8",     # non-numeric ts
        "sensor_1,1,NaN",
        "sensor_1,1,n/a",
        "sensor_1,1,Infinity",
        "sensor_1,1,",
        "",
        None,
        "sensor_1,99999999999999999999,1.0",  # ts beyond bigint
        "sensor_1,1,1e999",                   # temp beyond double
    ]
    got = _csv(spark, values)
    good = {k: (r.id, r.ts, r.temp) for k, r in got.items() if not r.is_bad}
    assert good == {
        0: ("sensor_1", 1748851200, 35.8),
        1: ("sensor_1", 1748851200, 35.8),
        2: ("sensor_1", 1748851200, 35.8),
        3: (" Sensor_1 ", 7, -3.0),
        4: ("", 7, 100.0),
    }
    for k in range(5, len(values)):
        assert got[k].is_bad and got[k].id is None and got[k].temp is None


def test_json_quoted_numbers(spark):
    values = [
        '{"id":"sensor_1","ts":"1748851200","temp":"35.8"}',
        '{"temp":35.8,"ts":1748851200,"id":"sensor_1"}',
        '{"id":"sensor_2","ts":5}',
        '{"id":"sensor_2","ts":5,"temp":null,"unit":"C"}',
        '{"id":"sensor_3","ts":5,"temp":"hot"}',
        '{"id":"sensor_3","ts":"5x","temp":1}',
        '{"ts":5,"temp":1}',
        '{"id":5,"ts":5,"temp":1}',
        '{"id":null,"ts":5,"temp":1}',
        '{"id":"sensor_4","ts":5,"temp":1',
        'not json',
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset long, value string")
    got = {r.msg_offset: r for r in decode_json_readings(df, keep=("msg_offset",)).collect()}
    good = {k: (r.id, r.ts, r.temp) for k, r in got.items() if not r.is_bad}
    assert good == {0: ("sensor_1", 1748851200, 35.8), 1: ("sensor_1", 1748851200, 35.8),
                    2: ("sensor_2", 5, None), 3: ("sensor_2", 5, None)}
    assert all(got[k].is_bad for k in range(4, len(values)))
    assert not any(isinstance(r.temp, float) and math.isnan(r.temp) for r in got.values())


def test_json_is_taken_strictly(spark):
    from skein.sources.messages import JSON_END, decode_json_readings
    good = ['{"id":"a","ts":1,"temp":2.5}', ' {"temp":"2.5","ts":"-1","id":"a","x":{"y":[1]}}\n', '{"id":"a","ts":1,"temp":null}',
            '{"id":"5","ts":1}']
    # made-up records that lenient parsers take
    bad = ["{'id':'a','ts':1}", '{"id":"a","ts":1} x', '{"id":"a","ts":1}{}', '{"id":"a","ts":1},{"id":"b","ts":1}',
           '{"id":"a","ts":1', '{"id":"a","ts":1}]', '[{"id":"a","ts":1}]', '{"id":"a","ts":1,"x":NaN}', '{"id":"a","ts":1,"x":01}',
           '{"id":"a","ts":1,}', '{id:"a","ts":1}', '{"id":5,"ts":1}', '{"id":"a","ts":1.5}', "", "null", None,
           '{"id":"a","ts":1},{"id":"' + JSON_END + '"}]']
    rows = [(0, n, value) for n, value in enumerate(good + bad)]
    df = spark.createDataFrame(rows, "kafka_partition int, msg_offset bigint, value string")
    got = {r.msg_offset: r.is_bad for r in decode_json_readings(df).collect()}
    assert [got[n] for n in range(len(rows))] == [False] * len(good) + [True] * len(bad)
