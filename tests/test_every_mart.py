"""Marts from the record log: stream and hand-off against the batch marts."""

import pytest
from souk.sources.envelopes import parse_envelopes


def rows(figures) -> list[tuple]:
    return sorted(map(tuple, figures.collect()), key=repr)


def test_lines_that_only_look_like_json_are_refused(spark):
    lines = ['{"resource":"messages","data":{"id":5}}', '{"resource":"messages","data":"{\\"id\\":5}"}', "{'resource':'messages','data':{'id':5}}", '{"resource":"messages","data":[1]}', '{"resource":"messages","data":{}}']
    parsed = parse_envelopes(spark.createDataFrame(list(enumerate(lines)), "envelope_id bigint, line string"))
    assert [r["reason"] is None for r in parsed.orderBy("envelope_id").collect()] == [True, False, False, False, True]
