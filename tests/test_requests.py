"""Request answers agree with a brute-force count over every (request, hotspot) pair."""

from collections import Counter
from datetime import datetime

import pytest

from wardwatch.operators.requests import answer_view_requests, incidents_per_request
from wardwatch.operators import serving
from wardwatch.plans.jobs import serve_requests
from wardwatch.sources.tables import TableNotFound, write_table


def _hotspots(spark):
    rows = [
        ("h1", datetime(2026, 3, 1, 0, 0), "Quận 1", "Fire"),
        ("h2", datetime(2026, 3, 1, 0, 0), "Quận 10", " fire "),
        ("h3", datetime(2026, 3, 15, 12, 30), "Quận 1, TP. X", "Crime"),
        ("h4", None, "Quận 1", "Crime"),
        ("h5", datetime(2026, 3, 31, 23, 59, 59), None, "Flooding"),
        ("h6", datetime(1890, 1, 1), "Quận 3", "Fire"),
        ("h6", datetime(1890, 1, 1), "Quận 3", "Fire"),
        ("h7", datetime(2026, 4, 1), "quận 1", None),
        ("h8", datetime(1970, 1, 1), "Quận 3", "Crime"),
    ]
    return spark.createDataFrame(rows, "incident_id string, event_time timestamp, district_name string, incident_type string")


def _requests(spark):
    # endpoint, type, district, start, end
    rows = [
        ("all", None, None, None, None),
        ("all", None, "Quận 1", None, None),
        ("all", None, "Quận 1", "2026-03-01", "2026-03-15 12:30:00"),
        ("all", None, "", "2026-03-01", "bad"),
        ("type", " FIRE ", None, None, None),
        ("type", "fire", "Quận 1", "2026-03-01T00:00:00Z", "2026-03-01T00:00:00Z"),
        ("type", "  ", None, None, None),
        ("type", None, "Quận 1", None, None),
        ("range", None, None, "2026-03-01", "2026-03-31T23:59:59.999Z"),
        ("range", None, None, "1969-12-31", "1970-01-02"),
        ("range", None, None, "2026-03-01", None),
        ("range", None, None, "2026-04-01", "2026-03-01"),
        ("all", None, "Nowhere", None, None),
    ]
    return spark.createDataFrame(
        [(i + 1, datetime(2026, 5, 1), *r) for i, r in enumerate(rows)],
        "request_id bigint, requested_at timestamp, endpoint string, type_param string, district_param string, "
        "start_param string, end_param string",
    )


def _brute_force(spark, requests, hotspots, answer=lambda selected: selected.count()):
    answers = {}
    for req in requests.collect():
        try:
            if req.endpoint == "type" and (req.type_param is None or not req.type_param.strip()):
                raise serving.InvalidParameter("a type request needs a type")
            if req.endpoint == "range":
                selected = serving.in_range(hotspots, req.start_param, req.end_param)
            else:
                start = serving.try_parse_bound(req.start_param)
                end = serving.try_parse_bound(req.end_param)
                both = start is not None and end is not None
                selected = serving.filter_incidents(
                    hotspots,
                    req.type_param if req.endpoint == "type" else None,
                    req.district_param,
                    start if both else None,
                    end if both else None,
                )
            answers[req.request_id] = ("ok", answer(selected))
        except serving.InvalidParameter:
            answers[req.request_id] = ("invalid", None)
    return answers


def test_answers_match_brute_force(spark):
    hotspots, requests = _hotspots(spark), _requests(spark)
    got = {r.request_id: (r.status, r.matched) for r in answer_view_requests(requests, hotspots).collect()}
    assert got == _brute_force(spark, requests, hotspots)
    assert got[1] == ("ok", 7)
    assert got[7] == ("invalid", None)


def test_answers_do_not_pair_every_request_with_every_hotspot(spark):
    plan = answer_view_requests(_requests(spark), _hotspots(spark))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_incidents_per_request_and_type_match_brute_force(spark):
    hotspots = _hotspots(spark).selectExpr("*", "CAST(substring(incident_id, 2) AS int) AS severity_weight")
    requests = _requests(spark)
    requests = requests.unionAll(requests.selectExpr("request_id + 100", *requests.columns[1:]))

    def per_type(selected):
        rows = selected.collect()
        severity = Counter()
        for row in rows:
            severity[row.incident_type] += row.severity_weight
        return {t: (n, severity[t]) for t, n in Counter(r.incident_type for r in rows).items()}

    expected = {(i, t): sums for i, (_, types) in _brute_force(spark, requests, hotspots, per_type).items() for t, sums in (types or {}).items()}
    got = {(r.request_id, r.incident_type): (r.incidents, r.total_severity) for r in incidents_per_request(requests, hotspots).collect()}
    assert got == expected and len(got) > 30


def test_serving_reads_only_stored_gold_and_needs_it(spark, scratch):
    write_table(_hotspots(spark).selectExpr("*", "1 AS severity_weight"), f"{scratch}/gold_flat_hotspots")
    served = serve_requests(spark, _requests(spark), scratch)
    assert served.where("request_id = 1").groupBy().sum("incidents").first()[0] == 7
    with pytest.raises(TableNotFound):
        serve_requests(spark, _requests(spark), f"{scratch}/nothing")
