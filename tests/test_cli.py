"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from shoalmark.cli import build_parser, main
from tests.builders import sample, write_survey_tables


def test_job_parameters_become_typed_options():
    parse = build_parser().parse_args
    histogram_args = parse(
        ["species_length_histogram", "data", "--names", "A b", "C d", "--bins", "5"]
    )
    assert (histogram_args.names, histogram_args.bins) == (["A b", "C d"], 5)
    extract_args = parse(
        ["synthesis_extract", "data", "--synthesis-id", "021", "--include-zeros"]
    )
    assert (
        extract_args.synthesis_id,
        extract_args.include_zeros,
        extract_args.output_dir,
    ) == ("021", True, None)


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "campaign_scorecard" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_result_is_printed_or_saved(small_dir, tmp_path, capsys):
    main(["statuses_in_use", small_dir])
    assert "No-Take" in capsys.readouterr().out
    main(
        [
            "species_length_histogram",
            small_dir,
            "--bins",
            "5",
            "--save",
            str(tmp_path / "bins"),
        ]
    )
    assert sorted(pq.read_table(tmp_path / "bins")["bin"].to_pylist()) == [
        0,
        1,
        2,
        3,
        4,
    ]


@pytest.mark.usefixtures("spark")
def test_options_override_individual_standard_fields(tmp_path):
    metadata = [sample("u1", status="Reserve"), sample("u2")]
    data_dir = write_survey_tables(tmp_path / "in", metadata=metadata)
    overrides = ["--statuses", "Reserve", "Fished", "--large-body-cm", "55.5"]
    main(["campaign_scorecard", data_dir, *overrides, "--save", str(tmp_path / "card")])
    assert pq.read_table(tmp_path / "card")["metadata_format"].to_pylist() == [100]
