"""Members, types and counts of made-up feed lines."""

from aerolens.sources.text_profile import member_types, schema_profile


def test_paths_and_types():
    line = ' {"a":{"b":[1,"x",null,{"c":true}],"d":{}},"e":[],"a":"again","f.g":1e999} '
    assert member_types(line) == {
        ("a", "object"), ("a", "string"), ("a.b", "array"), ("a.b[]", "number"), ("a.b[]", "string"), ("a.b[]", "null"),
        ("a.b[]", "object"), ("a.b[].c", "boolean"), ("a.d", "object"), ("e", "array"), ("f.g", "number"),
    }
    assert member_types('{"n":' + "9" * 10_000 + "}") == {("n", "number")}
    deep = member_types('{"a":' * 900 + "1" + "}" * 900)
    assert len(deep) == 900 and (".".join("a" * 900), "number") in deep


def test_other_lines_are_ignored():
    for line in ("", " ", "[1]", "null", '{"a":1} x', '{"a":1}}', '{"a":NaN}', "{'a':1}", '{"a":1,}'):
        assert member_types(line) == set()


def test_lines_and_files_are_counted(spark):
    rows = [("f", 1, '{"a":[1,2]}'), ("f", 2, '{"a":[1,2]}'), ("g", 1, '{"a":"x"}'), ("g", 2, "broken"), ("g", 3, '{"a":[]}'), ("g", 4, None)]
    got = schema_profile(spark.createDataFrame(rows, "file_name string, line_no long, value string")).collect()
    assert sorted(map(tuple, got)) == [("a", "array", 3, 2), ("a", "string", 1, 1), ("a[]", "number", 2, 1)]
