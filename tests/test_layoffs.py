import datetime as dt

import pytest

from strata.plans import layoffs
from tests.conftest import assert_matches_sql

NAMES = [
    "layoffs_clean", "layoffs_ranges", "layoffs_shutdowns", "layoffs_by_funding",
    "layoffs_totals_by_company", "layoffs_totals_by_industry", "layoffs_totals_by_country",
    "layoffs_totals_by_stage", "layoffs_totals_by_year", "layoffs_totals_by_month",
    "layoffs_running_total", "layoffs_top_companies", "layoffs_duplicate_report",
]

SCHEMA = (
    "company string, location string, industry string, total_laid_off int, percentage_laid_off string, "
    "date string, stage string, country string, funds_raised_millions int"
)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    sql = getattr(layoffs, name.upper() + "_SQL")
    assert_matches_sql(getattr(layoffs, name)(spark, root), root, sql)


def test_cleaning_rules_on_small_rows(spark):
    rows = [
        ("Acme", "SF", "Crypto Currency", 10, "0.1", "3/6/2023", "Seed", "United States.", 5),
        ("ACMÉ", "sf", "crypto currency", 10, "0.1", "3/6/2023", "seed", "United States.", 5),
        ("  Beta ", "NY", "", 5, None, "13/40/2023", "A", "United States", 1),
        ("beta", "NY", "Retail", None, "1", "1/2/2022", "A", "Canada.", 1),
        ("Gamma", "LA", None, None, None, "1/2/2022", "A", "Chile", 1),
    ]
    got = layoffs.clean(spark.createDataFrame(rows, SCHEMA)).orderBy("company").collect()
    # The two Acme spellings are one row; Beta is trimmed and repaired from beta; Gamma has no measure.
    assert [r["company"] for r in got] == ["ACMÉ", "Beta", "beta"] or [r["company"] for r in got] == ["Acme", "Beta", "beta"]
    by = {r["company"]: r for r in got}
    assert by["Beta"]["industry"] == "Retail" and by["Beta"]["date"] is None
    assert by["Beta"]["country"] == "United States"
    assert by["beta"]["country"] == "Canada." and by["beta"]["date"] == dt.date(2022, 1, 2)
    acme = got[0]
    assert acme["industry"] == "Crypto" and acme["country"] == "United States"
