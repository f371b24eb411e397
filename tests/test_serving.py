import datetime as dt

from barlake import schemas
from barlake.plans import jobs
from barlake.sources.tables import Lakehouse

RUN1 = dt.datetime(2024, 1, 2, 22, tzinfo=dt.timezone.utc)
RUN2 = dt.datetime(2024, 1, 3, 22, tzinfo=dt.timezone.utc)


def run_rows(symbol, start, run_id, run_ts, n=30, bad=None):
    """A made-up 30-step forecast run."""
    rows = []
    for h in range(1, n + 1):
        p = 100.0 + h
        rows.append((symbol, start + dt.timedelta(days=h - 1), h, p, p - 5, p + 5, "elastic_net", 1.5, run_id, run_ts))
    if bad is not None:
        s, d, h, p, lo, hi, m, c, r, t = rows[0]
        rows[0] = (s, d, h, bad, lo, hi, m, c, r, t)
    return rows


def summary(symbol, run_id, run_ts):
    return (symbol, "elastic_net", 1.5, 2.0, 300, run_id, run_ts)


def test_publish_twice_then_next_session(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    d0 = dt.date(2024, 1, 3)
    fc = spark.createDataFrame(run_rows("A", d0, "r1", RUN1), schemas.FORECAST)
    sm = spark.createDataFrame([summary("A", "r1", RUN1)], schemas.SUMMARY)
    jobs.run_publish(lake, fc, sm)
    jobs.run_publish(lake, fc, sm)
    counts = [lake.read(t).count() for t in jobs.SERVING_TABLES]
    assert counts == [1, 30, 1, 1]
    fc2 = spark.createDataFrame(run_rows("A", d0 + dt.timedelta(days=30), "r2", RUN2), schemas.FORECAST)
    sm2 = spark.createDataFrame([summary("A", "r2", RUN2)], schemas.SUMMARY)
    jobs.run_publish(lake, fc2, sm2)
    assert lake.read(jobs.HISTORY_TABLE).count() == 60
    status = lake.read(jobs.STATUS_TABLE).first()
    assert (status["history_rows"], status["pipeline_run_id"]) == (30, "r2")
    report = jobs.run_audit(lake, RUN2, "audit").first()
    assert (report["history_rows"], report["quality_status"]) == (60, "PASS")
    assert spark.table(jobs.LATEST_VIEW).first()["pipeline_run_id"] == "r2"
    before = lake.read(jobs.REPORT_TABLE).count()
    late = jobs.run_audit(lake, RUN2 + dt.timedelta(hours=48), "audit", max_age_hours=24)
    assert [r["quality_status"] for r in late.collect()] == ["FAIL"]
    assert lake.read(jobs.REPORT_TABLE).count() == before
