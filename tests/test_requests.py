"""Decoding logged dashboard requests."""

import datetime as dt

from phasewise.operators.requests import answer_requests

SCHEMA = "request_id bigint, received_at timestamp, http_method string, query_param string, body string"
T = dt.datetime(2024, 1, 1)

# Invented requests: (id, method, query parameter, body) and the expected
# (method, query_name, status, unknown_query, year, healthy_volunteers, multicountry, country).
CASES = [
    (1, "OPTIONS", None, None, ("OPTIONS", None, 200, None, None, None, None, None)),
    (2, "get", "summary_stats", None, ("GET", "summary_stats", 200, False, None, None, None, None)),
    (3, "GET", None, None, ("GET", None, 400, None, None, None, None, None)),
    (4, "POST", None, None, ("POST", None, 400, None, None, None, None, None)),
    (5, "POST", None, '{"query": "duration_summary", "filters": {"year": "abc"}}',
     ("POST", "duration_summary", 500, False, None, None, None, None)),
    (6, "POST", None, '{"query": "duration_summary", "filters": {"year": 2019.0, "healthy_volunteers": "false"}}',
     ("POST", "duration_summary", 200, False, 2019, True, False, None)),
    (7, "POST", None, '{"query": "duration_by_year", "filters": {"year": "", "healthy_volunteers": 0,'
                      ' "multicountry": "false", "country": "Germany"}}',
     ("POST", "duration_by_year", 200, False, None, False, True, None)),
    (8, "POST", None, '{"query": "duration_studies", "filters": {"year": 0, "multicountry": false,'
                      ' "country": " France"}}',
     ("POST", "duration_studies", 200, False, None, None, False, " France")),
    (9, "POST", None, '{"query": "top_sites", "filters": {"year": 2019}}',
     ("POST", "top_sites", 200, True, None, None, None, None)),
    (10, "POST", None, '{"query": "fda_regulated", "filters": {"year": "abc"}}',
     ("POST", "fda_regulated", 200, False, None, None, None, None)),
    (11, "POST", None, '{"filters": {"healthy_volunteers": "true", "country": "United St',
     ("POST", None, 400, None, None, None, None, None)),
    (12, "POST", None, '{"query": "duration_histogram", "filters": ["x"]}',
     ("POST", "duration_histogram", 200, False, None, None, False, None)),
    (13, "POST", None, '{"query": "", "filters": {}}', ("POST", None, 400, None, None, None, None, None)),
    (14, "post", None, '{"query": "Summary_Stats"}', ("POST", "Summary_Stats", 200, True, None, None, None, None)),
    (15, "POST", None, '{"query": "duration_summary", "filters": {"year": " 2020 ", "healthy_volunteers": null,'
                       ' "multicountry": null, "country": ""}}',
     ("POST", "duration_summary", 200, False, 2020, None, False, None)),
]


def test_decoding(spark):
    rows = [(i, T, m, q, b) for i, m, q, b, _ in CASES]
    got = {r[0]: tuple(r[1:]) for r in answer_requests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: want for i, _, _, _, want in CASES}
