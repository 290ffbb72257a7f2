"""The command line lists jobs and runs one."""

from starloom import cli


def test_run_writes_output(spark, sf0001, tmp_path):
    out = str(tmp_path / "visa")
    assert cli.main(["run", "visa_classes", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
