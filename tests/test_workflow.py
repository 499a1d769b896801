"""End-to-end tests for the pipeline and CLI, from real CSV files to published reports."""

import json
from datetime import date

import pytest
from pawledger.cli import main
from pawledger.plans.export.queries import denormalize_export
from tests.support import write_landing_file, to_sorted_tuples, values

AS_OF = date(2025, 3, 1)


def test_corrected_column_map_propagates_to_silver(spark, lakehouse, tmp_path):
    write_landing_file(
        tmp_path / "raw/one.csv", "site,code,hospital_name\nwrong,H1,North"
    )
    config_path = tmp_path / "sources.json"
    lakehouse_args = ["--root", lakehouse.root, "--prefix", lakehouse.prefix]

    def run_and_collect_hospitals(*command: str, id_column: str) -> list[tuple]:
        source = {
            "path": str(tmp_path / "raw"),
            "enabled": True,
            "column_map": {id_column: "hospital_id"},
        }
        config_path.write_text(json.dumps({"sources": {"annex": source}}))
        main([*command, *lakehouse_args, "--sources", str(config_path)])
        main(["silver", *lakehouse_args])
        return to_sorted_tuples(
            spark.table(lakehouse.catalog_name("silver", "hospital_master")),
            "hospital_id",
            "hospital_name",
        )

    assert run_and_collect_hospitals("bronze", id_column="site") == [("wrong", "North")]
    assert run_and_collect_hospitals(
        "remap", "--source", "annex", id_column="code"
    ) == [("H1", "North")]


def test_cli_reports_invalid_sources_config(tmp_path, capsys):
    config_path = tmp_path / "sources.json"
    config_path.write_text(json.dumps({"sources": {"hospital_a": {"path": "raw"}}}))
    with pytest.raises(SystemExit):
        main(["bronze", "--root", str(tmp_path), "--sources", str(config_path)])
    assert "No source is enabled" in capsys.readouterr().err
