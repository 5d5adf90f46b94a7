import json
from importlib import resources

import pytest

from rowsieve import SpecLayoutError, load_spec, parse_spec
from rowsieve.plans.wiring import validate_dataflow
from tests import specs


def test_spec_parses_identically_from_dict_string_or_file(spark, tmp_path):
    spec = specs.setup_intake_spec(tmp_path) | {
        "comment": "further keys are allowed at the root: ñ"
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec, ensure_ascii=False), "utf-8")
    (flow,) = parse_spec(spec)
    assert (
        [flow]
        == parse_spec(json.dumps(spec))
        == load_spec(spark, str(tmp_path / "spec.json"))
    )
    assert [step.outputs for step in flow.steps] == [
        ("checked_ok", "checked_ko"),
        ("stamped",),
    ]


def test_message_sink_without_topics_uses_default_topic(tmp_path):
    spec = specs.setup_intake_spec(tmp_path)
    del specs.sinks(spec)[0]["topics"]
    assert parse_spec(spec)[0].sinks[0].destinations == ("person",)


@pytest.mark.parametrize(
    "text", ["", '{"dataflows": [', "[]", "{}", '{"dataflows": [7]}']
)
def test_invalid_spec_text_is_rejected(text):
    with pytest.raises(SpecLayoutError):
        parse_spec(text)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda spec: specs.get_source(spec).pop("path"), r"sources\[0\] lacks 'path'"),
        (
            lambda spec: specs.sinks(spec)[1].update(savemode="APPEND"),
            "unknown key 'savemode'",
        ),
        (lambda spec: specs.sinks(spec)[1].update(paths="out"), "paths must be a list"),
        (lambda spec: specs.sinks(spec)[1].pop("paths"), "lists no paths"),
        (lambda spec: specs.steps(spec)[0]["params"].pop("input"), "lacks 'input'"),
        (
            lambda spec: specs.steps(spec)[1]["params"].update(addFields=[{}]),
            "lacks 'name'",
        ),
    ],
)
def test_layout_errors_identify_invalid_field(tmp_path, damage, complaint):
    spec = specs.setup_intake_spec(tmp_path)
    damage(spec)
    with pytest.raises(SpecLayoutError, match=complaint):
        parse_spec(spec)


def test_bundled_specs_pass_dataflow_validation():
    spec_paths = list(resources.files("rowsieve.jobs").joinpath("specs").iterdir())
    assert spec_paths
    for path in spec_paths:
        (flow,) = parse_spec(path.read_text("utf-8"))
        validate_dataflow(flow)
