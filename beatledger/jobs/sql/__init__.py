"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark plans.

Each file is named after the result it computes. It references the landed tables by name and lists
its dependencies on a ``-- uses:`` line. ``text()``, ``label()``, ``number()``, ``moment()``,
``unwrapped()`` and ``rounded()`` are macros defined below, expanded inline so that statements need
no setup.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_SCALED_INT_TEMPLATE = "CAST(CAST({} AS DECIMAL(33,4)) * 10000 AS HUGEINT)"

_MACROS = {
    "text": lambda expr: f"regexp_replace(coalesce({expr}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "label": lambda expr, default: f"coalesce(nullif(text({expr}), ''), {default})",
    "unwrapped": lambda expr: rf"""regexp_replace({expr}, '^{_WHITESPACE_PATTERN}*="(.*)"{_WHITESPACE_PATTERN}*$', '\1')""",
    "number": lambda expr: (
        f"coalesce(CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}')"
        f" THEN TRY_CAST(text({expr}) AS DECIMAL(18,4)) END, 0::DECIMAL(18,4))"
    ),
    "moment": lambda expr: (
        f"CASE WHEN regexp_full_match(text({expr}),"
        r" '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')"
        f" AND text({expr}) >= '0001' THEN TRY_CAST(text({expr}) AS TIMESTAMP) END"
    ),
    # Divide and round half to even using integer arithmetic, then rescale; 0 for a zero divisor.
    "rounded": lambda dividend, divisor, digits: (
        f"(nearest({_SCALED_INT_TEMPLATE.format(dividend)} * {10 ** int(digits)}, {_SCALED_INT_TEMPLATE.format(divisor)})"
        f"::DOUBLE / {10 ** int(digits)})"
    ),
    "nearest": lambda n, m: (
        f"coalesce(CASE WHEN {m} != 0 THEN sign({n}) * sign({m}) * ((2 * abs({n}) + abs({m}))"
        f" // (2 * abs({m})) - (2 * abs({n}) % (4 * abs({m})) = abs({m}))::INT) END, 0)"
    ),
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(")


def _expand_macros(sql: str) -> str:
    while call := _MACRO_CALL_PATTERN.search(sql):
        arguments, depth, start = [], 0, call.end()
        for position in range(start, len(sql)):
            depth += {"(": 1, ")": -1}.get(sql[position], 0)
            if depth < 0 or (depth == 0 and sql[position] == ","):
                arguments.append(sql[start:position].strip())
                start = position + 1
            if depth < 0:
                break
        sql = sql[: call.start()] + _MACROS[call[1]](*arguments) + sql[start:]
    return sql


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _iter_dependencies(name: str) -> Iterator[str]:
    """Yield a statement's transitive dependencies, each after its own dependencies."""
    for line in re.findall(r"^-- uses: (.*)$", _read_sql_file(name), re.MULTILINE):
        for dependency in line.split(", "):
            yield from _iter_dependencies(dependency)
            yield dependency


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained ``SELECT`` over the landed tables, with dependencies as CTEs."""
    cte_names = dict.fromkeys([*_iter_dependencies(name), name])
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_expand_macros(_read_sql_file(cte))})"
        for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
