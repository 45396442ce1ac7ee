import json
from collections import defaultdict

import pytest

from linemill.plans.staff.schema import employee_schema_inference, infer_schema
from tests.compare import rows, run_sql
from tests.tables import make_lines_df

TYPES = {(bool,): "boolean", (int,): "bigint", (dict,): "struct", (list,): "array"}


def reference_path_counts(lines: list[str]) -> list[tuple]:
    def reject_constant(constant):
        raise ValueError(constant)

    def try_parse(line):
        try:
            return json.loads(line, parse_constant=reject_constant)
        except ValueError:
            return None

    def describe_path(path, path_values):
        path_values = [value for value in path_values if value is not None]
        value_types = {type(value) for value in path_values}
        is_double = float in value_types and value_types <= {int, float}
        data_type = "double" if is_double else TYPES.get(tuple(value_types), "string")
        yield path[1:], data_type, len(path_values)
        children = defaultdict(list)
        for value in path_values if data_type in ("struct", "array") else []:
            for key in value:
                children[
                    f"{path}.{key}" if data_type == "struct" else f"{path}[]"
                ].append(value[key] if data_type == "struct" else key)
        for child in children.items():
            yield from describe_path(*child)

    values = [try_parse(line) for line in lines if line.strip(" \t")]
    objects = [value for value in values if isinstance(value, dict)]
    _, *paths = describe_path("", objects)
    n_corrupt = len(values) - len(objects)
    return sorted(paths + [("_corrupt_record", "string", n_corrupt)] * bool(n_corrupt))


def test_infers_schema_for_nested_and_mixed_types(spark, tmp_path):
    lines = [
        '{"n": 1, "x": 1, "e": 2, "mix": 1, "none": null, "line_id": true, "a b": {"OBJECT<": ""}}',
        '{"n": 2, "x": 1.0, "e": 1e3, "mix": {"hidden": 1}, "a b": {"c.d`": [1, null, 2]}}',
        '{"deep": [[{"k": 1}, null], [], null, [{"k": "one", "j": [true]}]], "mix": [1]}',
        "[{}]",
        " \t",
        '{"cut": 1',
    ]
    assert rows(
        infer_schema(make_lines_df(spark, lines), str(tmp_path))
    ) == reference_path_counts(lines)
    records = spark.read.parquet(f"{tmp_path}/records")
    assert rows(records, "record.mix") == [("1",), ("[1]",), ('{"hidden":1}',)]


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_employee_schema_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lines = [
        line
        for (line,) in run_sql("SELECT line FROM employee_lines", data_dir).fetchall()
    ]
    assert rows(employee_schema_inference(spark, data_dir)) == reference_path_counts(
        lines
    )
