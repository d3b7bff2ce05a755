import os

import pytest

from aeroloom.plans import metrics as M
from aeroloom.plans import metrics_sql as MS
from oracle import data_root
from oracle import assert_same

CASES = [
    (M.regression_metrics, MS.REGRESSION_METRICS_SQL),
    (M.regression_metrics_by_site, MS.REGRESSION_METRICS_BY_SITE_SQL),
    (M.regression_residuals, MS.REGRESSION_RESIDUALS_SQL),
    (M.classifier_metrics, MS.CLASSIFIER_METRICS_SQL),
    (M.classification_report, MS.CLASSIFICATION_REPORT_SQL),
    (M.metrics_dashboard, MS.METRICS_DASHBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, tables):
    d = os.path.join(data_root(), tables)
    assert_same(job(spark, d), d, sql)


def test_metric_trend_order(spark, sf001):
    assert_same(M.metric_trend(spark, sf001), sf001, MS.METRIC_TREND_SQL, ordered=True)
