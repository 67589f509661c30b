"""Reference SQL specs for the queries, in the DuckDB dialect.

Each spec is a `.sql` file next to the code it describes and may include another spec as
`{{name}}`. Specs favour clarity over scalability; the tests compare the Spark jobs against them.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def sql_spec(name: str) -> str:
    """Return the contents of `<name>.sql` with its includes expanded recursively."""
    sql = _find_spec_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: sql_spec(match[1]), sql)


def spec_names() -> set[str]:
    return set(_find_spec_files())


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
