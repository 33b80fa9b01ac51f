"""The command line lists the questions and runs one."""

from __future__ import annotations

import tempfile

from canopy.__main__ import main


def test_list_and_run(spark, data_dir, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "trees_by_species" in listed and "neighbor_counts" in listed
    folder = str(data_dir / "sf0.001")
    assert main(["trees_by_arrondissement", folder]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) > 0
    out = tempfile.mkdtemp(prefix="run-cli-") + "/species"
    assert main(["trees_by_species", folder, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 50
