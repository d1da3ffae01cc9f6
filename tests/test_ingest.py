import datetime as dt
from gridrev.operators import changes, ingest
from gridrev.schemas import PAYLOAD_SCHEMA, READING_COLUMNS, READING_SCHEMA
from gridrev.streaming.bronze import parse_messages

POLLED = dt.datetime(2026, 2, 5, 20, 31, 52, tzinfo=dt.timezone.utc)


def _payloads(spark, bodies, status=200):
    # Poll responses made up for the test, including broken ones.
    rows = [(i, "NATIONAL", "current", POLLED, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_empty_and_broken_bodies_give_no_rows(spark):
    df = _payloads(spark, ['{"data":[]}', "{}", "junk", None, '<html>502</html>'])
    assert ingest.payloads_to_messages(df).count() == 0
    counts = [(r.element_count, r.event_count) for r in ingest.poll_counts(df).collect()]
    assert counts == [(0, 0)] * 5


def test_errors_give_no_rows(spark):
    body = '{"data":[{"from":"2026-02-05T20:00Z","to":"2026-02-05T20:30Z","intensity":{"forecast":1}}]}'
    assert ingest.payloads_to_messages(_payloads(spark, [body], status=429)).count() == 0


def test_elements_shaped_and_rejected_one_by_one(spark):
    body = (
        '{"data":['
        '{"from":"2026-02-05T20:00Z","to":"2026-02-05T20:30Z","intensity":{"forecast":137,"actual":143,"index":"moderate"}},'
        '{"to":"2026-02-05T21:00Z","intensity":{"forecast":1}},'
        '{"from":"2026-02-05T21:00Z","to":"2026-02-05T21:30Z","intensity":null},'
        '{"from":"2026-02-05T21:30Z","to":"2026-02-05T22:00Z"},'
        '{"from":"2026-02-05T22:00Z","to":"2026-02-05T22:30Z","intensity":{"forecast":"bad","actual":null},"fuel_mix":[1]}'
        "]}"
    )
    df = _payloads(spark, [body])
    rows = ingest.payloads_to_messages(df).orderBy("element_pos").collect()
    assert [r.element_pos for r in rows] == [0, 2, 3, 4]
    first = rows[0]
    assert first.event_id == "3ba3bf9924bcea0f63f45dd9b2fee9b1c7986d3ed3399240ba9d8a00ee8f317d"
    assert first.fetched_at == "2026-02-05T20:31:52.000000+00:00"
    assert (first.forecast_gco2_kwh, first.actual_gco2_kwh, first["index"]) == (137.0, 143.0, "moderate")
    assert all(r.forecast_gco2_kwh is None for r in rows[1:])
    assert bytes(first.key) == first.event_id.encode()
    pc = ingest.poll_counts(df).first()
    assert (pc.element_count, pc.event_count) == (5, 4)
    assert ingest.rejected_elements(ingest.poll_elements(df)).count() == 1


def test_payload_outcomes(spark):
    rows = [
        (1, "A", "current", POLLED, None, None),
        (2, "A", "current", POLLED, 502, "<html/>"),
        (3, "A", "current", POLLED, 200, "junk"),
        (4, "A", "current", POLLED, 200, '{"data":[]}'),
        (5, "A", "current", POLLED, 200, '{"data":[{"from":"x"}]}'),
        (6, "A", "current", POLLED, 200, '{"data":[{"from":"x","to":"y"}]}'),
    ]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    got = [r.outcome for r in ingest.with_payload_outcome(df).orderBy("poll_id").collect()]
    assert got == ["no_response", "http_error", "not_json", "no_data", "partial", "ok"]


def test_message_round_trip_is_exact(spark):
    rows = [
        ("k", "2026-02-05T20:00Z", "2026-02-05T20:30Z", 137.0, float("nan"), None, "t", "s", "NATIONAL"),
        ("k2", None, "é  x", -1.5, None, "very low", None, None, None),
    ]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    back = changes.round_trip(df).select(*READING_COLUMNS).collect()
    for a, b in zip(sorted(rows, key=str), sorted([tuple(r) for r in back], key=str)):
        for x, y in zip(a, b):
            assert (x != x and y != y) or x == y


def test_unreadable_messages_become_all_null_rows(spark):
    # Broker records made up for the test.
    vals = [None, b"", b"not json", b"{}", b'{"event_id":"a","forecast_gco2_kwh":"bad","actual_gco2_kwh":NaN,"unit":"g"}']
    df = spark.createDataFrame(
        [(None, v if v is None else bytearray(v), "t", 0, i) for i, v in enumerate(vals)],
        "key binary, value binary, topic string, partition int, offset bigint",
    )
    rows = parse_messages(df).orderBy("offset").collect()
    assert len(rows) == 5
    for r in rows[:4]:
        assert all(r[c] is None for c in READING_COLUMNS)
    last = rows[4]
    assert last.event_id == "a" and last.forecast_gco2_kwh is None and last.actual_gco2_kwh != last.actual_gco2_kwh


def test_payload_elements_of_other_types_are_rejected_alone(spark):
    # Bodies made up for the test: mixed element types, wrongly typed fields, trailing text.
    bodies = [
        '{"data":[5,{"from":"c","to":"d"}]}',
        '{"data":[{"from":5,"to":6}]}',
        '{"data":[{"from":"a","to":"b","intensity":{"forecast":"NaN","actual":NaN,"index":7}}]}',
        '{"data":[{"from":"a","to":"b"}]} more',
        '{"data":[{"from":"a","to":"b"}]}] more',
        '{"data":[null,[1],"x"]}',
        '{"data":{"from":"a","to":"b"}}',
        '[{"data":[]}]',
    ]
    df = _payloads(spark, bodies)
    rows = {(r.poll_id, r.element_pos): r for r in ingest.payloads_to_messages(df).collect()}
    assert sorted(rows) == [(0, 1), (2, 0)]
    measured = rows[2, 0]
    assert measured.forecast_gco2_kwh is None and measured["index"] is None
    assert measured.actual_gco2_kwh != measured.actual_gco2_kwh
    counts = [(r.element_count, r.event_count) for r in ingest.poll_counts(df).orderBy("poll_id").collect()]
    assert counts == [(2, 1), (1, 0), (1, 1), (0, 0), (0, 0), (3, 0), (0, 0), (0, 0)]
    outcomes = [r.outcome for r in ingest.with_payload_outcome(df).orderBy("poll_id").collect()]
    assert outcomes == ["partial", "partial", "ok", "not_json", "not_json", "partial", "no_data", "not_json"]
    rejected = ingest.rejected_elements(ingest.poll_elements(df)).orderBy("poll_id", "element_pos").collect()
    assert [r.element for r in rejected] == ["5", '{"from":5,"to":6}', "null", "[1]", '"x"']
