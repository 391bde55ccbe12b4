"""Merges of partial records against a plain loop over them. The odd bodies are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from waterlens import queries as Q
from waterlens.plans import pages as PG

DAY = "response_id long, api string, endpoint string, landed_day date, page int, body string"


def page(number: int, day: int, body, api: str = "hydro") -> tuple:
    text = body if isinstance(body, str) else json.dumps(body)
    return number, api, "observations_tr", dt.date(2024, 12, day), 1, text


def test_records_change_only_what_they_carry(spark, tmp_path):
    at = {"code_station": "k0010010", "date_obs": "2024-12-01T00:00:00Z"}
    bodies = [page(1, 1, {"data": [at | {"debit": 5.0, "hauteur_eau": "12.5", "qualite_obs": "a"}]}),
              page(2, 2, [at | {"debit": None}]), page(3, 3, {"data": [at | {"qualite_obs": "b"}, 7, {"debit": 1}]}),
              page(4, 3, "<html>"), page(5, 3, {"count": 1}),
              page(6, 2, {"data": [{"code_bss": "12345X0001/P", "date_mesure": "2024-12-01"}]}, "piezo")]
    spark.createDataFrame(bodies, DAY).write.parquet(f"{tmp_path}/api_pages.parquet")
    for step in (None, 1):
        lake = f"{tmp_path}/lake-{step}"
        for _ in range(2):  # merging everything again changes nothing
            got = {r.api: tuple(r)[4:] for r in Q.merge_partial_records(spark, str(tmp_path), step, f"file://{lake}").collect()}
        assert got == {"hydro": (None, 12.5, None, "b", dt.date(2024, 12, 1), dt.date(2024, 12, 3)),
                       "piezo": (None, None, None, None, dt.date(2024, 12, 2), dt.date(2024, 12, 2))}
        assert spark.read.parquet(f"{lake}/quarantine/pages").count() == 2
        assert spark.read.parquet(f"{lake}/quarantine/records").count() == 2


def test_equal_plain_loop(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    updates = PG.partial_records(spark.read.parquet(f"{root}/api_pages.parquet")).updates.collect()
    want = {}
    for row in sorted(updates, key=lambda r: tuple(r.arrived)):
        held = want.setdefault((row.api, row.station_code, row.parameter_code, row.ts), {})
        held |= {c: row[c].value for c in PG.PARTIAL_COLUMNS if row[c] is not None}
    got = Q.merge_partial_records(spark, root, 40).collect()
    assert len(got) == len(want) > 0
    for row in got:
        held = want[tuple(row)[:4]]
        assert all(row[c] == held.get(c) for c in PG.PARTIAL_COLUMNS), row
