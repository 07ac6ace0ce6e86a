import ast
import re

from tests.model.data import header
from tests.model.values import compact, filled, cast_cell


def renamed_export_merge(data):
    cells = {}
    for file in sorted(
        data.files_of("csv"), key=lambda file: (file.written_at, file.file_path)
    ):
        for record_id, row in data.earlier(file.file_path).items():
            cells |= {
                (file.table_id, record_id, name): (text, file.file_path)
                for name, text in filled(row).items()
            }
    return [(*key, *value) for key, value in cells.items()]


class _NanToNoneTransformer(ast.NodeTransformer):
    def visit_Name(self, node):
        return ast.Constant(None) if node.id == "nan" else node


def list_literal_to_json(text):
    try:
        value = ast.literal_eval(
            _NanToNoneTransformer().visit(ast.parse(text, mode="eval"))
        )
    except (SyntaxError, ValueError):
        return None
    return (
        compact([] if text == "[nan]" else value) if isinstance(value, list) else None
    )


def legacy_list_upgrade(data):
    for file in data.files_of("csv"):
        table = data.declared.get((data.last, file.table_id))
        for name in map(
            header, table.lists if table and table.cell_format == "json" else []
        ):
            for line in data.sound[file.file_path]:
                if line.cells.get(name):
                    yield line.line_id, line.path, line.record_id, name, list_literal_to_json(
                        line.cells[name]
                    )


def csv_column_types(data):
    type_matchers = {
        "bigint": re.compile(r"-?(0|[1-9][0-9]{0,17})(\.0)?").fullmatch,
        "double": re.compile(r"-?(0|[1-9][0-9]{0,17})(\.[0-9]+)?").fullmatch,
        "boolean": re.compile("True|False").fullmatch,
        "date": lambda text: cast_cell(text, "date"),
    }
    for file in data.files_of("csv"):
        for name in file.headers:
            values = [
                line.cells[name]
                for line in data.sound[file.file_path]
                if line.cells[name]
            ]
            match_counts = {
                dtype: len([*filter(matcher, values)])
                for dtype, matcher in type_matchers.items()
            }
            best_type = max(match_counts, key=match_counts.get)
            inferred = (
                (best_type, len(values) - match_counts[best_type])
                if match_counts[best_type] * 2 > len(values)
                else ("string", 0)
            )
            yield file.file_path, name, len(values), *inferred
