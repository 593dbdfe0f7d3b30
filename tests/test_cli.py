import inspect
import subprocess
import sys
from pathlib import Path

import pytest

import modelkiln
from modelkiln import cli


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_parameters_are_exposed_as_options(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    help_text = capsys.readouterr().out
    for name in inspect.signature(cli.COMMANDS[command]).parameters.keys() - {
        "spark",
        "transform",
    }:
        assert f"--{name.replace('_', '-')} " in help_text


def test_options_are_parsed_to_declared_types():
    parse = cli.build_parser().parse_args
    prune_args = parse(
        "prune-samples --store s --now 2025-03-16T06:00Z --days 3".split()
    )
    assert (prune_args.now.hour, prune_args.days) == (6, 3)
    compare_args = parse("compare-runs --log calls --metrics f1 accuracy".split())
    assert (compare_args.metrics, compare_args.runs) == (["f1", "accuracy"], None)
