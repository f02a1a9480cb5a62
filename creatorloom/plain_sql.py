"""Reference implementations of the jobs in plain single-node SQL for DuckDB.

Each ``.sql`` file sits next to the job it describes, and the tests compare their results. A file
declares its dependencies in a ``-- uses: a, b`` line and reads the input tables as views.
Jobs that parse HTML or fit a model have no such file.
"""

import re
from pathlib import Path
from string import Template

# Regex patterns substituted for the $name placeholders in the SQL files.
PATTERNS = {
    "spaces": r"'[\t-\r\x{85}\pZ]+'",
    "padding": r"'^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$'",
    "emoji": r"'[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}]'",
    "mention": r"'@[\pL\pN_]+'",
    "url": r"'(http|www)[^\t-\r\x{85}\pZ]+'",
    "integer": r"'[+-]?[0-9]+'",
    "iso_time": r"'\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:?\d\d)'",
    "zulu_time": r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\dZ'",
}

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Return the query in ``<name>.sql``, with its transitive dependencies prepended as CTEs."""
    statements: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        statement = Template(SQL_FILES[query_name].read_text()).safe_substitute(
            PATTERNS
        )
        for line in re.findall(r"^-- uses: (.*)$", statement, re.MULTILINE):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(query_name, statement)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
