"""Reference implementations of the queries in DuckDB SQL, not optimized for scale.

Each package keeps its statements in its `sql` folder, and the tests compare each query with its
reference statement. In a statement, `$name` expands to the contents of `name.sql`.
"""

from pathlib import Path
from string import Template


def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by file stem, with `$name` references expanded recursively."""
    files = Path(__file__).parent.glob("*/sql/*.sql")
    templates = {
        file.stem: Template(file.read_text(encoding="utf-8")) for file in files
    }

    def render(name: str) -> str:
        references = templates[name].get_identifiers()
        return templates[name].substitute(
            {ref: f"\n{render(ref)}" for ref in references}
        )

    return {name: render(name) for name in sorted(templates)}
