import json
from datetime import date

import pytest

from rowsieve import in_range
from rowsieve.cli import main
from tests import specs
from tests.support import lines_in

OWN_RULES = {"senior": in_range(35, 120)}


@pytest.fixture
def command(spark, tmp_path, capfd, monkeypatch):
    """Run a subcommand on a spec; return its exit code and what it printed."""
    monkeypatch.setattr("rowsieve.cli.build_session", lambda: spark)

    def run(name, spec, *more):
        (tmp_path / "spec.json").write_text(json.dumps(spec))
        places = [
            "--input-root",
            str(tmp_path),
            "--topic-folder",
            str(tmp_path / "topics"),
        ]
        return (
            main([name, str(tmp_path / "spec.json"), *places, *more]),
            capfd.readouterr(),
        )

    return run


def parse_printed_records(output):
    return [json.loads(line) for line in output.out.splitlines()]


def test_run_reports_each_destination(command, tmp_path):
    code, output = command(
        "run", specs.setup_intake_spec(tmp_path), "--run-time", "2024-05-01"
    )
    assert (code, [record["n_rows"] for record in parse_printed_records(output)]) == (
        0,
        [1, 2],
    )
    assert lines_in(tmp_path / "discards") == specs.DISCARD_LINES


def test_with_a_ledger_a_second_run_takes_nothing_again(command, spec, tmp_path):
    specs.get_source(spec).update(schema="age INT, name STRING, office STRING")
    for counts in ([1, 2], [0, 0]):
        code, output = command("run", spec, "--ledger", str(tmp_path / "ledger"))
        assert (
            code,
            [record["n_rows"] for record in parse_printed_records(output)],
        ) == (0, counts)


def test_a_refusal_is_explained_and_fails(command, tmp_path):
    code, output = command(
        "run", specs.setup_intake_spec(tmp_path), "--dataflow", "intak"
    )
    assert code == 1
    assert "did you mean 'intake'" in output.err


def test_a_confined_run_writes_only_under_the_output_root(command, tmp_path):
    spec = specs.setup_intake_spec(tmp_path)
    confined = ["--output-root", str(tmp_path / "out"), "--confine-output"]
    code, output = command("run", spec, *confined)
    assert code == 1 and "leaves the output folder" in output.err
    specs.sinks(spec)[1].update(paths=["discards"])
    code, _ = command("run", spec, *confined, "--concurrent-sinks", "2")
    assert (code, lines_in(tmp_path / "out" / "discards")) == (0, specs.DISCARD_LINES)


def test_check_counts_failures_and_fails_on_unknown_rules(command, tmp_path):
    spec = specs.setup_intake_spec(tmp_path)
    specs.steps(spec).append(specs.validate_step("more", "people", ("age", "senior")))
    code, output = command("check", spec)
    assert (code, parse_printed_records(output)[-1]["status"]) == (1, "unknown_rule")
    code, output = command("check", spec, "--rules", f"{__name__}:OWN_RULES")
    assert (code, [record["n_failed"] for record in parse_printed_records(output)]) == (
        0,
        [1, 1, 2],
    )
    assert not (tmp_path / "discards").exists()


def test_check_reads_one_folder_under_each_of_its_schemas(command, tmp_path):
    spec = specs.setup_intake_spec(tmp_path)
    names_only = specs.get_source(spec) | {"name": "names", "schema": "name STRING"}
    spec["dataflows"][0]["sources"].append(names_only)
    specs.steps(spec).append(specs.validate_step("aged", "names", ("age", "notNull")))
    _, output = command("check", spec)
    assert [record["status"] for record in parse_printed_records(output)] == [
        "ok",
        "ok",
        "unknown_field",
    ]


def test_preview_shows_rows_and_writes_nothing(command, tmp_path):
    code, output = command("preview", specs.setup_intake_spec(tmp_path))
    assert code == 0
    assert "intake.checked_ko: 2 rows" in output.out and "Miguel" in output.out
    assert not (tmp_path / "discards").exists()


def test_propose_prints_the_checks_that_enough_rows_pass(command, tmp_path):
    def proposed(share):
        _, output = command(
            "propose", specs.setup_intake_spec(tmp_path), "--max-fail-share", share
        )
        (params,) = parse_printed_records(output)
        return [(item["field"], *item["validations"]) for item in params["validations"]]

    assert proposed("0") == [("name", "notEmpty"), ("office", "notNull")]
    assert proposed("0.5") == [
        ("age", "notNull"),
        ("name", "notEmpty"),
        ("office", "notEmpty"),
    ]


def test_stream_catches_up_and_stops(command, tmp_path):
    code, _ = command(
        "stream",
        specs.setup_intake_spec(tmp_path),
        "--checkpoint",
        str(tmp_path / "progress"),
    )
    assert code == 0
    assert lines_in(tmp_path / "discards") == specs.DISCARD_LINES


def test_stream_watches_each_source_and_lets_sinks_share_a_folder(command, tmp_path):
    spec = specs.setup_intake_spec(tmp_path)
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.jsonl").write_text('{"age":7}')
    spec["dataflows"][0]["sources"].append(
        {"name": "more", "path": "lines", "format": "JSONL"}
    )
    specs.sinks(spec).extend(
        specs.folder_sink("more", tmp_path / "discards") for _ in range(2)
    )
    code, _ = command("stream", spec, "--checkpoint", str(tmp_path / "progress"))
    assert code == 0
    assert lines_in(tmp_path / "discards") == sorted(
        [*specs.DISCARD_LINES, *['{"age":7}'] * 2]
    )
