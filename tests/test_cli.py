"""The command-line entry lists and runs jobs."""

from cardwise import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    for name in ("monthly_bills", "top_customers_by_spend", "incremental_transaction_load"):
        assert name in names
    assert "raw" not in names and "warehouse_for" not in names


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    out = f"{scratch}/cli_top_months"
    assert cli.main(["top_months_by_volume", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3
