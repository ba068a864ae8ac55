"""Indicator values on hand-built edge rows, worked out by hand."""

import pytest

from adrlens.operators import indicators as ind
from adrlens.operators.normalize import normalize_reports
from adrlens.plans.batch_job import indicator_base, indicators_from_base
from tests.edge_rows import edge_frame


def _rounded(rows):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows}


OPERATORS = {**ind.BATCH_INDICATORS, **ind.STREAM_INDICATORS}


@pytest.mark.parametrize("name", sorted(ind.BATCH_INDICATORS))
def test_shared_base_gives_the_same_indicators(spark, name):
    reports = normalize_reports(edge_frame(spark))
    from_base = indicators_from_base(indicator_base(reports))[name].collect()
    direct = ind.BATCH_INDICATORS[name](reports).collect()
    assert _rounded(map(tuple, from_base)) == _rounded(map(tuple, direct))
    assert len(from_base) == len(direct)


def test_sorted_indicators_put_nulls_where_expected(spark):
    reports = normalize_reports(edge_frame(spark))
    months = [r.report_month for r in ind.monthly_reports(reports).collect()]
    assert months[0] is None and months[1:] == sorted(months[1:])
    rates = [r.fatality_rate for r in ind.fatality_by_drug(reports).collect()]
    assert rates == [1 / 11, None]
    counts = [r.report_count for r in ind.top_drugs(reports).collect()]
    assert counts == sorted(counts, reverse=True)


def test_score_for_every_flag_combination(spark):
    import itertools

    from adrlens.functions.labels import seriousness_score

    values = [True, False, None]
    combos = list(itertools.product(values, repeat=4))
    df = spark.createDataFrame(combos, "is_fatal boolean, is_life_threat boolean, is_hospitalized boolean, is_disabling boolean")
    got = df.select("*", seriousness_score().alias("s")).collect()
    assert len(got) == 81
    for r in got:
        want = 4 * (r.is_fatal is True) + 3 * (r.is_life_threat is True) + 2 * (r.is_hospitalized is True) + (r.is_disabling is True)
        assert r.s == float(want)
