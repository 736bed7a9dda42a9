"""Message validation and routing against Python's own JSON parser, plus edge cases."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campus_analytics import jobs
from campus_analytics.operators import routing
from campus_analytics.schemas import KINDS, TOPIC_SCHEMA


def _python_verdict(value: bytes):
    try:
        parsed = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "malformed", None, None
    if not isinstance(parsed, dict):
        return "unrouted", None, None
    kinds = [k for k, spec in KINDS.items() if all(f.wire in parsed for f in spec)]
    if not kinds:
        return "unrouted", None, None
    return "routed", ",".join(kinds), parsed


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_and_routing_agree_with_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(tables, "topic_log.parquet")).to_pylist()
    expected_verdicts, expected_routes = {}, {k: {} for k in KINDS}
    for r in rows:
        verdict, kinds, parsed = _python_verdict(r["value"])
        key = (r["partition"], r["offset"])
        expected_verdicts[key] = (verdict, kinds)
        if parsed is not None:
            for kind in kinds.split(","):
                expected_routes[kind][key] = tuple(_as_text(parsed[f.wire]) for f in KINDS[kind])
    got = {(r.partition, r.offset): (r.verdict, r.kinds) for r in jobs.validate_messages(spark, tables).collect()}
    assert got == expected_verdicts
    for kind, job in (
        ("student", jobs.route_students),
        ("subject", jobs.route_subjects),
        ("enrolment", jobs.route_enrolments),
        ("activity", jobs.route_activities),
    ):
        routed = {(r[0], r[1]): tuple(r[2:]) for r in job(spark, tables).collect()}
        assert routed == expected_routes[kind]


ENROLMENT_KEYS = {f.wire: None for f in KINDS["enrolment"]}
ACTIVITY_KEYS = {f.wire: None for f in KINDS["activity"]}

# Made-up messages covering each verdict; none comes from real records.
EDGE_MESSAGES = [
    (json.dumps({**ENROLMENT_KEYS, "extra": "x"}).encode(), "routed", "enrolment"),
    (json.dumps({**ENROLMENT_KEYS, **ACTIVITY_KEYS}).encode(), "routed", "activity,enrolment"),
    (json.dumps({k: 1 for k in list(ENROLMENT_KEYS)[:-1]}).encode(), "unrouted", None),
    (json.dumps({**{k: 1 for k in ENROLMENT_KEYS if k != "Período"}, "Periodo": 1}).encode(), "unrouted", None),
    (b"42", "unrouted", None),
    (b"null", "unrouted", None),
    (b'"a"', "unrouted", None),
    (b'["a"]', "unrouted", None),
    (b"{}", "unrouted", None),
    (b'{"a":1', "malformed", None),
    (b"{'a':1}", "malformed", None),
    (b'{"a":1} x', "malformed", None),
    (b'{"a":1}] x', "malformed", None),
    (b'{"a":1}} x', "malformed", None),
    (b'{"a":1},{"a":2}', "malformed", None),
    (b"", "malformed", None),
    (b"  ", "malformed", None),
    (b"\xff", "malformed", None),
    (b' {"a":1}\n', "unrouted", None),
    (json.dumps({**ENROLMENT_KEYS, "Nota do aluno": float("nan")}).encode(), "routed", "enrolment"),
    (b'{"a":NaN}', "unrouted", None),
    (b'{"a":+Infinity}', "malformed", None),
    (b'{"a":"x\\" +Infinity"}', "unrouted", None),
]


def test_edge_messages(spark):
    rows = [(None, v, "t", 0, i, None, 0) for i, (v, _, _) in enumerate(EDGE_MESSAGES)]
    messages = spark.createDataFrame(rows, TOPIC_SCHEMA)
    got = {r.offset: (r.verdict, r.kinds) for r in routing.validate_messages(messages).collect()}
    for i, (_, verdict, kinds) in enumerate(EDGE_MESSAGES):
        assert got[i] == (verdict, kinds), EDGE_MESSAGES[i][0]


def test_quarantine_plus_routed_is_everything(spark, small_tables):
    total = jobs.read_topic_messages(spark, small_tables).count()
    rejected = jobs.quarantine_messages(spark, small_tables).count()
    routed = jobs.validate_messages(spark, small_tables).where(F.col("verdict") == "routed").count()
    assert rejected + routed == total


def test_decoding_keeps_row_count_and_nulls_bad_bytes(spark, data_root):
    tables = os.path.join(data_root, "odd")
    decoded = jobs.read_topic_messages(spark, tables)
    raw = pq.read_table(os.path.join(tables, "topic_log.parquet")).to_pylist()
    assert decoded.count() == len(raw)
    bad = sum(1 for r in raw if not _decodes(r["value"]))
    assert decoded.where(F.col("text").isNull()).count() == bad


def _decodes(v):
    try:
        v.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_non_finite_numbers_keep_their_json_text(spark):
    # Made-up enrolment message whose grade is a bare NaN.
    value = json.dumps({**ENROLMENT_KEYS, "Nota do aluno": float("nan"), "Curso": float("inf")}).encode()
    messages = spark.createDataFrame([(None, value, "t", 0, 0, None, 0)], TOPIC_SCHEMA)
    row = routing.route_enrolments(messages).first()
    assert (row.Nota_Aluno, row.Curso) == ("NaN", "Infinity")


def test_nested_values_keep_every_digit(spark):
    # Made-up values: numbers in spellings a parser would change, beside strings that look like marked numbers.
    values = {
        "Curso": '{"a":2.50,"b":[1E5,-0.0,{"n1":"n2"}],"s3":"s\\"n4\\" \\\\"}',
        "Codigo da Disciplina": "[1234567890.12345678901234567890,123456789012345678901234567890,true,null,NaN]",
        "Nota do aluno": "7.50",
        "Frequencia do aluno": "1e2",
        "Status": '"n5"',
        "Período": '"s"',
        "Matrícula do aluno": "false",
        "Motivo reprovação": '""',
    }
    message = "{" + ", ".join(f'"{key}": {value}' for key, value in values.items()) + "}"
    messages = spark.createDataFrame([(None, message.encode(), "t", 0, 0, None, 0)], TOPIC_SCHEMA)
    row = routing.routed_fields(routing.judge_messages(messages), "enrolment", names="wire").first().asDict()
    strings = ("Status", "Período", "Motivo reprovação")
    assert {k: row[k] for k in values} == {k: v.strip('"') if k in strings else v for k, v in values.items()}


def test_plain_members_are_the_same_with_and_without_marks(spark):
    # Made-up values, none of which a parser rewrites; in the second message a fraction beside them asks for marks.
    values = {
        "Curso": "1" * 500,
        "Codigo da Disciplina": '{"a": [1, "n2", {"s3": null}], "b": "x\\"y\\u00e9"}',
        "Nota do aluno": "12345678901234567890123",
        "Frequencia do aluno": "null",
        "Status": '"sn: 1.50"',
        "Período": '"n\\u00e3o"',
        "Matrícula do aluno": "true",
        "Motivo reprovação": '"[1]"',
    }
    plain = "{" + ",".join(f'"{key}": {value}' for key, value in values.items())
    rows = [(None, (plain + end).encode(), "t", 0, i, None, 0) for i, end in enumerate(("}", ', "extra": 2.50}'))]
    routed = routing.routed_fields(routing.judge_messages(spark.createDataFrame(rows, TOPIC_SCHEMA)), "enrolment", names="wire")
    first, second = (tuple(r)[2:] for r in routed.orderBy("offset").collect())
    assert first == second
    expected = dict(zip(routed.columns[2:], first))
    assert expected["Curso"] == "1" * 500 and expected["Status"] == "sn: 1.50" and expected["Motivo reprovação"] == "[1]"


def test_each_message_is_parsed_few_times(spark):
    messages = spark.createDataFrame([], TOPIC_SCHEMA)
    plan = routing.validate_messages(messages)._jdf.queryExecution().optimizedPlan().toString()
    # The keys serve all kinds.
    assert plan.count("jsonObjectKeys") == 1
