"""DuckDB reference queries for cross-checking the Spark results.

Each is stored in a `.sql` file next to the Spark implementation and reads input tables by name.
`@name` expands to the statement in `name.sql`. No Spark job uses these queries.
"""

import re
from pathlib import Path

_SQL_LIBRARY_DIR = Path(__file__).parent


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Load `<name>.sql` from the package or `extra_dirs`, expanding `@` references recursively."""
    (path,) = (
        path
        for folder in (_SQL_LIBRARY_DIR, *extra_dirs)
        for path in folder.rglob(f"{name}.sql")
    )
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"@(\w+)", lambda match: f"(\n{load_statement(match[1], *extra_dirs)})", sql
    )
