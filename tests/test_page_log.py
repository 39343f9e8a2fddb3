"""Pages of a made-up service that fails in several ways."""

import json

from souk.sources.page_log import extract_page_log, request_page

STATUS = {1: [200], 2: [503, 429, 200], 3: [404], 4: [500] * 9, 5: [502, 403], 6: [200]}


def made_up_service(page, attempt):
    status = STATUS[page["page"]][attempt - 1]
    return status, page["served"] if status == 200 else None


def test_outcome_of_every_page(spark, tmp_path):
    item = lambda k: json.dumps({"id": k, "username": f"u{k}", "created_at": "2024-01-02T03:04:05+02:00"})
    rows = [("users", p, [item(10 * p), item(10 * p + 1)] if p < 6 else None) for p in STATUS]
    pages = spark.createDataFrame(rows, "resource string, page int, served array<string>")
    outcome = extract_page_log(pages, made_up_service, f"{tmp_path}/out", wait=0).collect()
    assert {r["page"]: tuple(r)[2:] for r in outcome} == {
        1: (1, True, 2), 2: (3, True, 2), 3: (1, False, 0), 4: (6, False, 0), 5: (2, False, 0), 6: (1, True, 0),
    }
    users = spark.read.parquet(f"{tmp_path}/out/items/users").collect()
    assert sorted((r["id"], r["username"], str(r["created_at"])) for r in users) == [(k, f"u{k}", "2024-01-02 01:04:05") for k in (10, 11, 20, 21)]
    assert spark.read.parquet(f"{tmp_path}/out/items/chats").count() == 0
    assert {(r["page"], r["status"]) for r in spark.read.parquet(f"{tmp_path}/out/lost").collect()} == {(3, 404), (4, 500), (5, 403)}


def test_waits_grow(monkeypatch):
    waits = []
    monkeypatch.setattr("souk.sources.page_log.time.sleep", waits.append)
    assert request_page(lambda page, attempt: (503, None), None, wait=1) == (6, 503, None)
    assert waits == [1, 2, 4, 8, 16]
