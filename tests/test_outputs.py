"""Jobs that write their result return exactly what they wrote."""

from riskfold.plans import hypotheses, scores


def test_pricing_table_is_written_as_csv(spark, sf001, scratch):
    got = scores.pricing_table(spark, sf001, out_path=f"{scratch}/pricing", expense=0.0, profit=0.0)
    written = spark.read.option("header", "true").csv(f"{scratch}/pricing")
    assert written.columns == got.columns and written.count() == got.count() > 0
    row = written.where("ModelPremium IS NOT NULL").first()
    assert abs(float(row["ModelPremium"]) - float(row["ProbClaim"]) * float(row["PredSeverity"])) < 1e-6


def test_hypothesis_report_is_one_csv_file(spark, sf001, scratch):
    got = hypotheses.risk_hypothesis_suite(spark, sf001, report_path=f"{scratch}/report")
    written = spark.read.option("header", "true").csv(f"{scratch}/report")
    assert {r["Hypothesis"] for r in written.collect()} == {r["Hypothesis"] for r in got.collect()}
    assert written.count() == 7 and len(written.inputFiles()) == 1
