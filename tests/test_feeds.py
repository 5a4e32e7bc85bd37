"""Feed record bodies are checked before typing and every problem is reported."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from netledger.operators import feeds

# Made-up feed records for the test.
GOOD = {"schema_version": "1.0.0", "observation_id": "obs-00000001", "observed_at": "2026-02-12T12:27:02Z",
        "source": {"kind": "edr", "name": "endpoint-agent"},
        "subject": {"names": ["hub01.corp.example"], "addresses": [{"ip": "10.255.0.10", "mac": "02:ff:00:00:00:0a"}]},
        "labels": {"env": "Prod "}, "os_guess": {"name": "Linux 6.X", "accuracy": 86.0},
        "services": [{"protocol": "tcp", "port": 22, "state": "open"}]}


def _variant(**changes):
    body = json.loads(json.dumps(GOOD))
    for path, value in changes.items():
        target = body
        keys = path.split("__")
        for k in keys[:-1]:
            target = target[int(k)] if isinstance(target, list) else target[k]
        target[keys[-1]] = value
    return json.dumps(body)


def _errors(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "record_id bigint, body string")
    return [r.errors for r in feeds.check_json_records(df).orderBy("record_id").collect()]


def test_good_record_passes(spark):
    assert _errors(spark, [json.dumps(GOOD)]) == [[]]


def test_each_problem_is_named(spark):
    bodies = [
        _variant(extra_key=1),
        _variant(subject__addresses__0__mac=None),
        _variant(services__0__port="22"),
        _variant(schema_version="0.9.0"),
        json.dumps(GOOD)[:60],
        _variant(subject__addresses=[]),
        "[1, 2]",
        _variant(subject__names=["ok", None, 5]),
    ]
    got = _errors(spark, bodies)
    assert got[0] == ["/extra_key:unknown"]
    assert got[1] == ["/subject/addresses/0/mac:null"]
    assert got[2] == ["/services/0/port:type"]
    assert got[3] == ["/schema_version:const"]
    assert got[4] == ["/:unparseable"]
    assert got[5] == []
    assert got[6] == ["/:type"]
    assert got[7] == ["/subject/names:null", "/subject/names:type"]


def test_checked_records_are_typed_once(spark):
    df = spark.createDataFrame([(1, json.dumps(GOOD)), (2, "{")], "record_id bigint, body string")
    rows = {r.record_id: r for r in feeds.check_records(df).collect()}
    assert rows[1].b.subject.names == ["hub01.corp.example"] and rows[1].errors == []
    assert rows[2].b is None and rows[2].errors == ["/:unparseable"]


def test_nulls_are_found_at_any_depth(spark):
    bodies = [
        _variant(reachability={"reachable": True, "reason": None}),
        _variant(evidence=[{"artifact": {"uri": None}}]),
        _variant(source__adapter={"name": None}),
        _variant(services__0__cpe=["cpe:/a", None]),
        _variant(reachability={"reason": 'says \\"null\\": null, "null"'}, labels={"a": None}),
        _variant(services__0__tls={"subject": None}),
    ]
    errors = _errors(spark, bodies)
    assert [len(e) for e in errors] == [1, 1, 1, 1, 0, 0], errors


def test_each_record_is_written_out_as_text_only_to_look_for_deep_nulls(spark, capsys):
    """Field names come from the parsed body; writing every object as text again doubled the work."""
    feeds.check_json_records(spark.createDataFrame([(1, "{}")], "record_id bigint, body string")).explain()
    assert "json_object_keys" not in capsys.readouterr().out


def test_only_records_without_problems_are_found_sound_by_type(spark):
    """Made-up records: the quick look may leave a sound record to the full check, but never pass a bad one."""
    changes = [{"subject__names": x} for x in (["a", None], ["a", 5], [["a"]], "a", ["null"])]
    changes += [{"subject__addresses": x} for x in ([{"ip": "1"}, {"ip": 5}], [{"ip": "1"}, "b"], [{"ip": "1", "x": "y"}], [None])]
    changes += [{"services": x} for x in ([{"port": 22}, {"port": 2.5}], [{"port": 22}, {"port": "22"}], [{"cpe": ["a"]}, {"cpe": ["a", 1]}])]
    changes += [{"labels": x} for x in ({"a": 1}, {"a": None}, {"a": "b", "c": {"d": "e"}}, {"a: STRING, b": 1})]
    changes += [{key: "x"} for key in ("", "observation_id: STRING, run_id", "observation_id, run_id", "os_guess", "schema_version")]
    bodies = [_variant(**c) for c in changes] + ["{", "[]", '"a"', "null", json.dumps(GOOD)[:-1] + ', "labels": {}}']
    rows = spark.createDataFrame([(b,) for b in [*bodies, json.dumps(GOOD)]], "body string")
    v = F.try_parse_json("body")
    found = rows.select("body", feeds._surely_sound(F.col("body"), v).alias("sound"), feeds._variant_errors(v).alias("errors"),
                        feeds.json_record_errors(F.col("body")).alias("reported")).collect()
    assert [r.body for r in found if r.sound] == [json.dumps(GOOD)]
    assert all(r.errors == r.reported for r in found)
