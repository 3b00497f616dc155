"""Export windows, the incremental export and the ledger steps."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerfeed.jobs.income import branch_attributes_job
from ledgerfeed.jobs.submissions import catch_up_exports_job, resend_rejected_files_job
from ledgerfeed.operators import submissions
from ledgerfeed.operators.selection import assign_export_window
from ledgerfeed.plans import export
from ledgerfeed.session import settings
from ledgerfeed.sources import versions
from ledgerfeed.sources.ledger import ledger_versions, read_ledger
from tests.test_income_journal import Till


@pytest.mark.parametrize(
    "weekdays, day, start, end, run",
    [
        ([0, 1, 2, 3, 4, 5, 6], "2026-02-11", "2026-02-11", "2026-02-11", "2026-02-12"),
        ([1, 4], "2026-02-11", "2026-02-09", "2026-02-11", "2026-02-12"),
        ([1, 4], "2026-02-12", "2026-02-12", "2026-02-15", "2026-02-16"),
        ([1], "2026-02-09", "2026-02-09", "2026-02-15", "2026-02-16"),
        ([0], "2026-02-11", "2026-02-08", "2026-02-14", "2026-02-15"),
    ],
)
def test_export_windows(spark, weekdays, day, start, end, run):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    r = assign_export_window(df, "d", weekdays).collect()[0]
    assert (str(r["period_start"]), str(r["period_end"]), str(r["run_date"])) == (start, end, run)


def test_nightly_window():
    assert export.nightly_window(dt.date(2026, 2, 12), [1, 4]) == (dt.date(2026, 2, 9), dt.date(2026, 2, 12))
    assert export.nightly_window(dt.date(2026, 2, 11), [1, 4]) is None
    assert export.nightly_window(dt.date(2026, 2, 15), [0]) == (dt.date(2026, 2, 8), dt.date(2026, 2, 15))


def test_mark_and_clear_are_idempotent(spark):
    ledger = spark.createDataFrame(
        [(5, "cashup", "1", dt.datetime(2026, 1, 1), "cron", "a.csv"), (6, "invoice", "INV-1 ", dt.datetime(2026, 1, 1), "u", "b.csv")],
        "entry_id bigint, kind string, record_key string, submitted_at timestamp_ntz, submitted_by string, filename string",
    )
    keys = spark.createDataFrame([("1",), ("2",), ("3",), ("2",)], "record_key string")
    at = dt.datetime(2026, 2, 1, 2, 0)
    once = submissions.mark_submitted(ledger, keys, "cashup", "f.csv", at)
    twice = submissions.mark_submitted(once, keys, "cashup", "f.csv", at)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    rows = {r["record_key"]: r for r in once.where("kind = 'cashup'").collect()}
    assert rows["1"]["filename"] == "a.csv" and {rows["2"]["entry_id"], rows["3"]["entry_id"]} == {7, 8}
    inv = submissions.mark_submitted(ledger, spark.createDataFrame([("inv-1",)], "record_key string"), "invoice", "g.csv", at)
    assert inv.count() == 2  # matches ignoring case and trailing spaces
    cleared = submissions.clear_submitted(once, spark.createDataFrame([("2",)], "record_key string"), "cashup")
    assert sorted(r["record_key"] for r in cleared.where("kind = 'cashup'").collect()) == ["1", "3"]


def closed_days(builder, *days: int) -> str:
    """A made-up extract with one sale, one cashup and one closed invoice on each day of June 2026."""
    till = Till(builder)
    for day in days:
        till.sale("PRINT", day, at=f"2026-06-{day:02d} 10:00:00")
        till.cashup(day, at=f"2026-06-{day:02d} 18:00:00")
        builder.add("invoices", (day, f"INV-{day}", 5, dt.date(2026, 6, day), None, None))
    return builder.write()


def sent_keys(spark, location: str, out: str) -> dict[str, list[str]]:
    """Per file, the keys that the export ledger has for it, each with a line of that file."""
    entries, keys = read_ledger(spark, location, out).export_ledger.collect(), {}
    for e in sorted(entries, key=lambda e: e["record_key"]):
        with open(os.path.join(out, "files", e["filename"])) as file:
            # journal rows name the cashup in their description, invoices their number
            assert (f"({e['record_key']})-" if e["kind"] == "cashup" else f'"{e["record_key"]}"') in file.read()
        keys.setdefault(e["filename"], []).append(e["record_key"])
    return keys


JUNE = {"start": dt.date(2026, 6, 1), "end": dt.date(2026, 7, 1)}


def test_each_marked_key_is_in_exactly_one_file(builder, spark, tmp_path):
    location, out = closed_days(builder, 1, 2), str(tmp_path)
    ledger, income = read_ledger(spark, location, out), ("income",)
    at = dt.datetime(2026, 7, 1, 2, 0)
    export.export_incremental(ledger, out, at, income, start=dt.date(2026, 6, 1), end=dt.date(2026, 6, 2))
    # another window at the same run time finds the name taken, and marks nothing
    with pytest.raises(FileExistsError):
        export.export_incremental(ledger, out, at, income, start=dt.date(2026, 6, 2), end=dt.date(2026, 6, 3))
    assert sent_keys(spark, location, out) == {"LIB_INC_20260701020000.csv": ["1"]}
    again = export.export_incremental(ledger, out, at + dt.timedelta(days=1), income, **JUNE)
    assert again.found == {"income": True}
    assert export.export_incremental(ledger, out, at + dt.timedelta(days=2), income, **JUNE).found == {"income": False}
    # a cleared cashup is sent again, in a new file
    cleared = submissions.clear_submitted(ledger.export_ledger, spark.createDataFrame([("1",)], "record_key string"), "cashup")
    versions.publish_version(cleared, ledger_versions(out))
    with pytest.raises(FileExistsError):
        export.export_incremental(ledger, out, at, income, **JUNE)
    export.export_incremental(ledger, out, at + dt.timedelta(days=3), income, **JUNE)
    assert sent_keys(spark, location, out) == {"LIB_INC_20260702020000.csv": ["2"], "LIB_INC_20260704020000.csv": ["1"]}


def stop(*args, **kwargs):
    raise RuntimeError("stopped for the test")


def test_failing_income_feed_does_not_stop_the_invoices(builder, spark, tmp_path, monkeypatch):
    location, out = closed_days(builder, 1), str(tmp_path)
    monkeypatch.setattr(export.income_plan, "run_income", stop)
    with pytest.raises(RuntimeError):
        export.export_incremental(read_ledger(spark, location), out, dt.datetime(2026, 7, 1, 2, 0), **JUNE)
    assert sent_keys(spark, location, out) == {"LIB_AP_01072026020000.csv": ["INV-1"]}
    runs = spark.read.parquet(str(tmp_path / "runs")).collect()
    assert [(r["income_found"], r["invoices_found"], r["status"]) for r in runs] == [(False, True, "failed")]


def test_catch_up_resumes_after_a_stop_at_any_step(builder, spark, tmp_path, monkeypatch):
    location, out = closed_days(builder, 1, 2), str(tmp_path)
    job = lambda: catch_up_exports_job(spark, location, dt.date(2026, 6, 2), dt.date(2026, 6, 3), out)
    # stopped with written files not yet sent, with sent files not yet marked, and before the run was logged
    for module, step in ((export.files, "move"), (export.submissions, "new_entries"), (export, "_log_run")):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(module, step, stop)
            job()
    expected = {
        "LIB_INC_20260602020000.csv": ["1"], "LIB_AP_02062026020000.csv": ["INV-1"],
        "LIB_INC_20260603020000.csv": ["2"], "LIB_AP_03062026020000.csv": ["INV-2"],
    }
    rows = [(dt.datetime(2026, 6, d, 2), 1, f"LIB_INC_202606{d:02d}020000.csv", 1, f"LIB_AP_{d:02d}062026020000.csv") for d in (2, 3)]
    for _ in range(2):  # the second catch-up sends nothing
        assert sorted(map(tuple, job().collect())) == rows
        assert sent_keys(spark, location, out) == expected
        assert sorted(n for n in os.listdir(tmp_path / "files") if n.endswith(".csv")) == sorted(expected)


def test_rejected_files_are_sent_again(builder, spark, tmp_path):
    may = lambda day: dt.datetime(2026, 5, day, 2)
    builder.add("export_ledger", (1, "cashup", "1", may(2), "u", "bad.csv"), (2, "invoice", "inv-2 ", may(3), "u", "bad2.csv"),
                (3, "cashup", "77", may(2), "u", "bad.csv"), (4, "cashup", "2", may(20), "u", "good.csv"),
                (5, "cashup", "2", may(2), "u", "other.csv"))
    location = closed_days(builder, 1, 2)
    found = resend_rejected_files_job(spark, location, export_dir=str(tmp_path)).collect()
    again = dt.datetime(2026, 7, 1, 2)
    assert sorted(tuple(r)[:1] + tuple(r)[3:] for r in found) == [
        (1, again, "cron", "LIB_INC_20260701020000.csv"), (2, again, "cron", "LIB_AP_01072026020000.csv"),
        (3, may(2), "u", "bad.csv"), (4, may(20), "u", "good.csv"), (5, again, "cron", "LIB_INC_20260701020000.csv"),
    ]


def test_branch_with_another_field_only_takes_both_defaults(builder):
    builder.add("attribute_values", (1, 9, "branches", "Opening Hours", "NEW", "9-5"))
    found = branch_attributes_job(builder.spark, builder.write()).collect()
    assert [tuple(r) for r in found] == [("NEW", "RN03", "CUL074")]


def test_few_records_leave_the_sent_keys_unshuffled(spark, tmp_path):
    entries = spark.range(50_000).selectExpr("id as entry_id", "'cashup' as kind", "cast(id as string) as record_key")
    entries.write.parquet(str(tmp_path / "entries"))
    records = spark.createDataFrame([(3,), (60_000,)], "cashup_id bigint")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        unsent = submissions.exclude_submitted(records, spark.read.parquet(str(tmp_path / "entries")), submissions.CASHUP)
        assert [r["cashup_id"] for r in unsent.collect()] == [60_000]
        # the records go to the keys, so only keys that they have are left to compare
        assert "LeftSemi, BuildRight" in unsent._jdf.queryExecution().executedPlan().toString()
