import datetime as dt
import statistics

import pytest

from metricforge.operators.anomalies import backfill_scores, detect_anomalies, score_rows

AS_OF = dt.date(2024, 6, 30)


def series(spark, group, earlier, today):
    rows = [(AS_OF - dt.timedelta(days=i + 1), group, float(v)) for i, v in enumerate(earlier)]
    rows.append((AS_OF, group, float(today)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "metric_date date, g string, value double")


def test_ten_zeros_then_spike(spark):
    df = frame(spark, series(spark, "a", [0] * 10, 10))
    out = detect_anomalies(df, "value", ["g"], as_of=AS_OF).collect()
    assert len(out) == 1 and out[0].z_score == pytest.approx(3.0151, abs=1e-4)
    assert out[0].is_anomaly and out[0].metric_name == "value"


def test_nine_zeros_is_below_threshold(spark):
    df = frame(spark, series(spark, "a", [0] * 9, 10))
    assert detect_anomalies(df, "value", ["g"], as_of=AS_OF).count() == 0
    z = score_rows(df, "value", ["g"], as_of=AS_OF).first().z_score
    assert z == pytest.approx(2.8460, abs=1e-4)


def test_flat_series_and_null_group(spark):
    rows = series(spark, "flat", [5] * 10, 5) + series(spark, None, [0] * 10, 10)
    assert detect_anomalies(frame(spark, rows), "value", ["g"], as_of=AS_OF).count() == 0


def test_global_baseline(spark):
    rows = series(spark, "a", [0] * 5, 10) + series(spark, "b", [0] * 5, 0)
    out = detect_anomalies(frame(spark, rows), "value", [], as_of=AS_OF).collect()
    assert len(out) == 1 and out[0].value == 10.0


def test_backfill_excludes_scored_day(spark):
    rows = series(spark, "a", [0, 1] * 10, 10)
    scored = backfill_scores(frame(spark, rows), "value", ["g"], "metric_date", AS_OF, AS_OF)
    r = scored.first()
    assert r.mean_val == pytest.approx(0.5)
    assert r.z_score == pytest.approx((10 - 0.5) / r.stddev_val)


def test_backfill_combines_several_rows_a_day(spark):
    rows = [(AS_OF - dt.timedelta(days=1 + i // 3), "a", float(i * i % 7)) for i in range(30)] + [(AS_OF, "a", 9.0), (AS_OF, "a", None)]
    values = [v for day, _, v in rows if day < AS_OF]
    for scored in (backfill_scores(frame(spark, rows), "value", ["g"], "metric_date", AS_OF, AS_OF),
                   score_rows(frame(spark, rows), "value", ["g"], as_of=AS_OF, exclude_current=True)):
        r = scored.where("value IS NOT NULL").first()
        assert r.mean_val == pytest.approx(statistics.mean(values))
        assert r.stddev_val == pytest.approx(statistics.stdev(values))
