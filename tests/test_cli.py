"""End-to-end tests that run jobs through the CLI."""

import csv
import io

import pytest

from playlore.cli import JOBS, build_parser, main
from playlore.models import SVD, KNNBaseline
from tests.samples import MOODS, PLAYS, SONGS
from tests.support import write_table


def to_delimited_text(rows, delimiter=",") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(row[1:] for row in rows)
    return buffer.getvalue()


def run(command: str, **options) -> None:
    main([command, *(f"--{name}={value}" for name, value in options.items())])


def test_query_result_is_written_and_shown(spark, tiny_tables, tmp_path, capsys):
    run("query", query="listen_summary", tables=tiny_tables, output=tmp_path)
    run("show", location=tmp_path)
    assert capsys.readouterr().out.count("listens_per_user") == 2


def test_missing_model_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="playlore score: no model has been saved"):
        run("score", model=tmp_path, requests=tmp_path, output=tmp_path)


def test_parses_predictor_and_scale_arguments():
    arguments = [
        "--ratings=r",
        "--model=m",
        '--predictor=SVD:{"n_factors": 5}',
        "--scale=1,5",
    ]
    options = build_parser().parse_args(["train-from-ratings", *arguments])
    assert (options.predictor, options.scale) == (SVD(n_factors=5), (1, 5))


@pytest.mark.parametrize("command", JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"playlore {command}" in capsys.readouterr().out
