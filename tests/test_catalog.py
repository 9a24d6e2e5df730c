from riskfold.__main__ import main


def test_runner_writes_a_job_result(spark, sf001, scratch, capsys):
    main(["run", "portfolio_loss_ratio", "--tables", sf001, "--output", f"{scratch}/out"])
    assert '"rows": 1' in capsys.readouterr().out
    row = spark.read.parquet(f"{scratch}/out").first()
    assert row["Status"] in ("PROFITABLE", "UNPROFITABLE")
