"""File scans with awkward text, the topic classifier and plan shapes."""

from __future__ import annotations

import json
import os

from billwise import jobs
from billwise.plans import classifier, reports
from billwise.plans.bills import src_bills, stage_passed_topic_bills
from billwise.sources.files import scan_keyed_bill_lists, scan_roster_csv
from billwise.sources.landing import Landing
from tests.conftest import landing


def test_scan_keyed_bill_lists_discards_keys(spark, scratch_dir):
    # Made-up bill-list documents for the test.
    docs = [
        {"status": "OK", "snapshot_id": 1, "masterlist": {
            "session": {"session_id": 7, "session_name": "Regular"},
            "0": {"bill_id": 10, "number": "AB 1", "status": " 4 ", "title": "Café “quotes” — ok"},
            "1": {"bill_id": 11, "number": "SB2", "status": 4, "description": "line\nbreak"},
        }},
        {"status": "OK", "snapshot_id": 2, "masterlist": {"0": {"bill_id": 10, "number": "AB 1"}}},
    ]
    for i, d in enumerate(docs):
        with open(os.path.join(scratch_dir, f"doc{i}.json"), "w", encoding="utf-8") as f:
            json.dump(d, f, ensure_ascii=False, indent=2)
    rows = scan_keyed_bill_lists(spark, scratch_dir).collect()
    got = sorted(((r.snapshot_id, r.bill_id, r.number, r.status, r.session_id) for r in rows), key=repr)
    want = [(1, None, None, None, 7), (1, 10, "AB 1", " 4 ", None), (1, 11, "SB2", "4", None), (2, 10, "AB 1", None, None)]
    assert got == sorted(want, key=repr)
    assert any(r.title == "Café “quotes” — ok" for r in rows)


def test_scan_roster_csv_by_header_name(spark, scratch_dir):
    # Made-up roster file: columns out of order, quotes, a newline, leading zeros and an empty field.
    path = os.path.join(scratch_dir, "roster.csv")
    header = ["jurisdiction", "name", "id", "current_district", "district_address", "gender"]
    rows = [
        ["CA", "Zoë \"Z\" Ortiz ", "ocd-person/1", "07", "1 Main St,\nSuite 2", ""],
        ["CA", "N/A", "ocd-person/2", "12", "", "Female"],
    ]
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join('"' + v.replace('"', '""') + '"' if v else "" for v in r) + "\n")
    cols = ["id", "name", "current_district", "district_address", "gender", "jurisdiction"]
    got = {r.id: r for r in scan_roster_csv(spark, path, cols).collect()}
    assert got["ocd-person/1"].name == 'Zoë "Z" Ortiz '
    assert got["ocd-person/1"].current_district == "07"
    assert got["ocd-person/1"].district_address == "1 Main St,\nSuite 2"
    assert got["ocd-person/1"].gender is None
    assert got["ocd-person/2"].name == "N/A"


def test_topic_classifier_holds_out_well(spark):
    land = Landing(spark, landing("sf0.01"))
    labelled = classifier.labelled_bills(src_bills(land.bill_entries), ["climate", "environment", "emission", "energy",
                                                                      "pollution", "greenhouse", "decarbonization",
                                                                      "zero-emission", "sustainability"])
    model = classifier.train_topic_model(labelled)
    scored = classifier.score_bills(model, labelled)
    assert classifier.holdout_accuracy(scored) >= 0.85
    assert scored.count() == labelled.count()


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm_and_push_filters(spark):
    land = Landing(spark, landing("sf0.01"))
    for report in (reports.landed_top_sponsors, reports.landed_passed_bills, reports.landed_influence_scores):
        text = plan_text(report(land))
        assert "FileScan parquet" in text and "Join" in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "EqualTo(requested_session,2172)" in plan_text(stage_passed_topic_bills(land.bill_entries))


def test_influence_report_aggregates_once(spark):
    report = reports.landed_influence_scores(Landing(spark, landing("sf0.01")))
    text = report._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Aggregate [member_name") == 1


def test_export_reports_json_lines(spark, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    written = jobs.export_reports_json(spark, landing("odd"), output=out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("report="))
    assert folders == ["report=influence", "report=passed_bills", "report=top_sponsors"]
    records = [json.loads(r.record) for r in written.where("report = 'influence'").collect()]
    assert records and all("climate_committees" in r and "district" in r for r in records)
    assert any(r["climate_committees"] is None or isinstance(r["climate_committees"], list) for r in records)
    assert written.count() == jobs.export_reports_json(spark, landing("odd")).count()
