"""Jobs that fit models and combine their results, against their parts on a small data folder."""

import pytest

from patronage.plans import diagnostics, lifetime, survival, value
from patronage.sources.tables import read_table
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def folder():
    return sf_dir("0.001")


def test_served_values_are_ranked(spark, folder):
    table = value.clv_job(spark, folder).toPandas()
    assert table.customer_id.is_unique and len(table) == value._rfm(spark, folder, value.DEFAULT).count()
    assert table.clv_rank.dropna().tolist() == table.clv.rank(ascending=False, method="min").dropna().tolist()
    assert table.clv.to_numpy() == pytest.approx((table.pred_purchases * table.pred_aov).to_numpy(), nan_ok=True)
    summary = value.clv_job_summary(spark, folder).first().asDict()
    assert max(v for v in summary.values() if v is not None) == pytest.approx(table.clv.max())


def test_segments_follow_risk_and_lifetime(spark, folder):
    table = lifetime.segmentation_job(spark, folder).toPandas()
    assert table.customer_id.is_unique and (table.erl_days > 0).all()
    assert (table.segment == table.risk_label + "/" + table.life_bucket).all()
    assert (table.groupby("segment").customer_id.transform("count") == table.segment_size).all()
    actions = {r.segment: r.action_tag for r in read_table(spark, folder, "segment_playbook").collect()}
    assert (table.action_tag == table.segment.map(actions)).all()
    for _, rows in table.groupby("segment"):
        best = rows.sort_values(["erl_days", "customer_id"], ascending=[False, True]).customer_id.head(10).tolist()
        assert rows.dropna(subset="example_rank").sort_values("example_rank").customer_id.tolist() == best


def test_profiles_join_what_the_models_say(spark, folder):
    table = lifetime.customer_profile(spark, folder).toPandas().set_index("customer_id")
    risk = survival.risk_scores(spark, folder).toPandas().set_index("customer_id")
    churn = survival.churn_probability(spark, folder).toPandas().set_index("customer_id")
    served = value.clv_calibrated(spark, folder).toPandas().set_index("customer_id")
    assert table.index.is_unique and set(table.index) == set(risk.index)
    assert table.risk_score.to_dict() == pytest.approx(risk.risk_score.to_dict())
    probability = next(c for c in churn.columns if "churn" in c or "prob" in c)
    assert table.churn_probability.to_dict() == pytest.approx(churn[probability].to_dict(), abs=1e-12)
    assert table.clv.dropna().to_dict() == pytest.approx(served.clv.reindex(table.clv.dropna().index).to_dict())


def test_candidate_models_are_ranked_by_score(spark, folder):
    table = diagnostics.cox_model_selection(spark, folder).toPandas()
    assert sorted(table.model_id) == sorted(r.model_id for r in read_table(spark, folder, "covariate_sets").collect())
    good = table[table.status == "ok"]
    assert len(good) and good["rank"].tolist() == good.score.rank(ascending=False, method="first").tolist()
    score = 0.5 * (good.c_index - 0.5) + 0.3 * good.ph_holds.astype(float) + 0.2 * good.acceptable.astype(float)
    assert good.score.to_numpy() == pytest.approx(score.to_numpy())


def test_hazard_report_has_a_row_per_covariate(spark, folder):
    fit = {r.covariate: r.coef for r in survival.cox_fit(spark, folder).collect()}
    rows = diagnostics.cox_baseline_report(spark, folder).collect()
    assert {r.covariate: r.coef for r in rows} == pytest.approx(fit)
    warnings = sum(r.unexpected_sign + r.unstable + r.not_significant for r in rows)
    assert {r.grade for r in rows} == {"good" if not warnings else "fair" if warnings <= 2 else "poor"}
