"""Reports over a published snapshot equal the same reports over the landing tables."""

import tempfile

import pytest

from koinonia.plans import build
from koinonia.plans.dashboards import DASHBOARD_REPORTS
from koinonia.plans.star import PublishedStar, Star
from koinonia.sources.landing import Landing


@pytest.fixture(scope="module")
def both(spark, sf001):
    landing = Landing(spark, sf001)
    root = tempfile.mkdtemp(prefix="published-")
    build.build_star(landing, root)
    return Star(landing), PublishedStar(landing, root)


@pytest.mark.parametrize("name", sorted(set(DASHBOARD_REPORTS) - {"approx_monthly_attendees"}))
def test_report_same_on_published_star(both, name):
    raw, published = both
    report = DASHBOARD_REPORTS[name]

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    assert rows(report(published)) == rows(report(raw))
