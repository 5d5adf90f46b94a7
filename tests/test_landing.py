import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from rowsieve import WiringError
from rowsieve.jobs.people import PERSON_SCHEMA
from rowsieve.sources import json_arrays
from rowsieve.sources.json_files import parse_landing
from rowsieve.sources.landing import LandingZone, extract_file_id, land_files
from tests import plain_json
from tests.support import to_multiset, total_shuffle_bytes, read_table_rows


def write(folder, files):
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)


def get_file_statuses(spark, path):
    with parse_landing(LandingZone(spark, str(path)), None) as parsed:
        return to_multiset(parsed.files)


def test_reads_only_top_level_json_files(spark, tmp_path):
    included = {"a.json": b"[{}]", "b c+%41.json": b"[]", "empty.json": b""}
    ignored = [
        "X.JSON",
        "a.json.tmp",
        "notes.txt",
        "sub/y.json",
        "day=1/y.json",
        "dir.json/y.json",
    ]
    folder = write(
        tmp_path / "in box",
        included | dict.fromkeys(ignored, b"[0]") | {"sub/0.json": b""},
    )
    assert get_file_statuses(spark, folder + "/*") == to_multiset(
        [
            ("a.json", "read", 1),
            ("b c+%41.json", "read", 0),
            ("empty.json", "not_json", None),
        ]
    )


def test_reads_json_files_that_spark_treats_as_hidden(spark, tmp_path):
    hidden = {
        "_a.json": b'[{"age":1}]',
        ".b c.json": b"[",
        ".json": b"[]",
        "_zero.json": b"",
    }
    ignored = ["_SUCCESS", "_notes.txt", "_sub/a.json", "_dir.json/a.json"]
    folder = write(
        tmp_path, hidden | dict.fromkeys(ignored, b"[0]") | {"a.json": b'[{"age":2}]'}
    )
    with parse_landing(LandingZone(spark, folder), PERSON_SCHEMA) as parsed:
        assert to_multiset(
            json_arrays.read_records(parsed.arrays, PERSON_SCHEMA).select("age")
        ) == to_multiset([(1,), (2,)])
        assert {name: status for name, status, _ in parsed.files.collect()} == {
            **dict.fromkeys(["a.json", "_a.json", ".json"], "read"),
            **dict.fromkeys([".b c.json", "_zero.json"], "not_json"),
        }


def test_accepts_single_file_path(spark, tmp_path):
    folder = write(tmp_path, {"a.json": b"[]", "b.json": b"[{}]"})
    assert get_file_statuses(spark, f"{folder}/b.json") == to_multiset(
        [("b.json", "read", 1)]
    )


def test_non_utf8_file_is_reported_as_not_json(spark, tmp_path):
    folder = write(tmp_path, {"latin.json": '[{"name":"ñ"}]'.encode("latin-1")})
    assert get_file_statuses(spark, folder) == to_multiset(
        [("latin.json", "not_json", None)]
    )


def test_empty_folder_has_no_files_and_missing_folder_raises(spark, tmp_path):
    assert get_file_statuses(spark, tmp_path) == to_multiset([])
    with pytest.raises(WiringError, match="does not exist"):
        LandingZone(spark, str(tmp_path / "missing"))


def test_land_files_writes_intact_files_inside_folder_for_any_file_name(
    spark, tmp_path, awkward_data
):
    folder = tmp_path / "landing"
    source_files = read_table_rows(awkward_data, "person_files")
    for _ in range(2):
        land_files(
            spark.read.parquet(f"{awkward_data}/person_files.parquet"), str(folder)
        )

    landed_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert len(landed_paths) == len(source_files)
    assert all(folder in path.parents for path in landed_paths)
    assert to_multiset(
        LandingZone(spark, str(folder))
        .bodies()
        .select(extract_file_id("file_name"), "body")
    ) == to_multiset(
        (row["file_id"], row["body"])
        for row in source_files
        if plain_json.is_source(row["file_name"])
    )


# Constructed so that nearly every split boundary falls inside a string, escape or nested value.
RECORDS = [
    {"name": name, "age": age, "more": [{"a": [1, 2]}, {"b": "},{"}]}
    for age, name in enumerate(
        ['"},{"', "\\" * 41, '\\",[', "ñ😀,]", "", "x" * 200] * 3
    )
]
ARRAY = json.dumps(RECORDS, ensure_ascii=False)
LARGE_FILES = {
    "compact.json": ARRAY,
    "in dented.json": " \n" + json.dumps(RECORDS, indent=2) + "\n",
    "spacious.json": "[" + " " * 300 + "]",
    "cut.json": ARRAY[:-1],
    "twice.json": f"{ARRAY},{ARRAY}",
    "trailing.json": ARRAY[:-1] + ", " + " " * 300 + "]",
    "doubled.json": f"{ARRAY[:-1]},{' ' * 300},{ARRAY[1:]}",
    "quote.json": ARRAY.replace('"age"', '"age', 1),
    "mixed.json": ARRAY[:-1] + ",null]",
    "typed.json": ARRAY[:-1] + ',{"age":"1"}]',
    "ended.json": ARRAY + "}",
    "marked.json": "\ufeff" + ARRAY,
    "_hidden.json": ARRAY,
    "odd {a,b} [*] 100%+.json": ARRAY,
    "small.json": '[{"age":1}]',
    "object.json": json.dumps(dict(enumerate(RECORDS))),
    "padded object.json": " " * 300 + json.dumps(dict(enumerate(RECORDS))),
    "_object.json": '{"a":1}',
    "object with comma.json": json.dumps(dict(enumerate(RECORDS)))[:-1]
    + ", "
    + " " * 300
    + "}",
    "misclosed.json": ARRAY[:-1] + "}",
    "text.json": json.dumps(ARRAY),
    "number.json": "1" * 300,
    "blank.json": " " * 300,
    "nested.json": f"[{ARRAY},{ARRAY}]",
}


@pytest.mark.parametrize("split_above", [12, 28, 256])
def test_splitting_large_files_does_not_change_results(spark, tmp_path, split_above):
    folder = write(
        tmp_path, {name: body.encode() for name, body in LARGE_FILES.items()}
    )
    expected = {name: plain_json.status(body) for name, body in LARGE_FILES.items()}
    valid_files = {
        name: json.loads(LARGE_FILES[name])
        for name in expected
        if expected[name] == "read"
    }

    with parse_landing(
        LandingZone(spark, folder, split_above), PERSON_SCHEMA
    ) as parsed:
        assert (
            parsed.arrays.filter("file_name = 'compact.json'").count()
            >= len(RECORDS) // 2
        )
        actual = {
            name: (status, n_records)
            for name, status, n_records in parsed.files.collect()
        }
        records_df = json_arrays.read_records(
            parsed.arrays, PERSON_SCHEMA, ["file_name", "source_position"]
        )
        assert to_multiset(records_df) == to_multiset(
            (name, position, *plain_json.extract_person(record))
            for name, elements in valid_files.items()
            for position, record in enumerate(elements)
        )
    for name, status in expected.items():
        assert actual[name][0] == status, name
        assert actual[name][1] == (
            len(valid_files[name]) if name in valid_files else None
        )


def test_large_file_is_parsed_by_multiple_tasks(spark, tmp_path):
    folder = write(tmp_path, {"export.json": json.dumps(RECORDS * 2000).encode()})
    with parse_landing(
        LandingZone(spark, folder, split_above=1 << 16), PERSON_SCHEMA
    ) as parsed:
        assert parsed.arrays.select(F.spark_partition_id()).distinct().count() > 1
        assert to_multiset(parsed.files) == to_multiset(
            [("export.json", "read", len(RECORDS) * 2000)]
        )


def test_large_file_is_not_shuffled_or_rewritten(spark, tmp_path, shared_bytes):
    content = json.dumps(
        [{"name": uuid.uuid4().hex * 2, "age": n} for n in range(50_000)]
    ).encode()
    folder = write(tmp_path, {"export.json": content})
    shuffled_before = total_shuffle_bytes(spark)
    stored_before = shared_bytes()
    with parse_landing(
        LandingZone(spark, folder, split_above=1 << 20), PERSON_SCHEMA, cache=False
    ) as parsed:
        records_df = json_arrays.read_records(
            parsed.arrays, PERSON_SCHEMA, ["source_position"]
        )
        assert records_df.filter("age = source_position").count() == 50_000
    assert 0 < total_shuffle_bytes(spark) - shuffled_before < 0.01 * len(content)
    assert shared_bytes() - stored_before < 0.01 * len(content)


def test_folder_is_listed_once_without_recursion(spark, tmp_path):
    folder = write(tmp_path, {"a.json": b"[{}]", "archive/b.json": b"[]"})
    # These symlink cycles would make a recursive listing hang.
    (tmp_path / "archive" / "loop").symlink_to(tmp_path / "archive")
    (tmp_path / "archive" / "again").symlink_to(tmp_path / "archive")
    landing_zone = LandingZone(spark, folder)
    write(tmp_path, {"later.json": b"[]"})
    assert to_multiset(landing_zone.manifest) == to_multiset([("a.json", 4)])
    assert to_multiset(landing_zone.bodies()) == to_multiset([("a.json", "[{}]")])


def test_file_modified_after_listing_raises(spark, tmp_path):
    landing_zone = LandingZone(spark, write(tmp_path, {"a.json": b"[{}]"}))
    write(tmp_path, {"a.json": b"[{},{}]"})
    with pytest.raises(Exception, match="has changed since it was listed"):
        landing_zone.bodies().collect()


def test_non_utf8_file_name_does_not_affect_other_files(spark, tmp_path):
    names = [os.fsdecode(b"se\xf1or.json"), os.fsdecode(b"se\xf1or.txt"), "a.json"]
    assert get_file_statuses(
        spark, write(tmp_path, dict.fromkeys(names, b"[]"))
    ) == to_multiset([("a.json", "read", 0), ("se\\xf1or.json", "not_json", None)])


def test_hadoop_filesystem_gives_same_statuses_as_local_filesystem(spark, tmp_path):
    files = {name: body.encode() for name, body in LARGE_FILES.items()}
    folder = write(
        tmp_path, files | {"empty.json": b"", "sub/a.json": b"[]", "a.txt": b""}
    )
    mount = f"mount{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount}.link./in"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    assert get_file_statuses(spark, f"viewfs://{mount}/in") == get_file_statuses(
        spark, folder
    )
