import pytest

from cohortvalue import cli


@pytest.mark.parametrize("job", cli.COMMANDS)
def test_command_parses_with_only_positional_paths(job):
    paths = [name for name in cli.COMMANDS[job] if not name.startswith("--")]
    args = cli.build_parser().parse_args([job.__name__.replace("_", "-"), *paths])
    assert args.job is job and [getattr(args, name) for name in paths] == paths


def test_missing_input_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="^cohortvalue: .*nowhere does not exist$"):
        cli.main(["clean", f"{tmp_path}/nowhere", f"{tmp_path}/clean"])
