"""Reference queries, in DuckDB SQL, that define what the jobs compute.

Each query is stored next to its job in a file of the same name, and refers to input tables by name.
The queries favour clarity over scalability, and the tests compare job output against them. Queries
share common table expressions through ``$name`` placeholders, which expand to ``name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def is_defined(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Return the fully expanded SQL for a job or shared fragment."""
    return expand_sql_template(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_template(text: str, **fragments: str) -> str:
    """Replace each ``$name`` with the given fragment, falling back to ``definition(name)``."""
    template = Template(text)
    unresolved_names = set(template.get_identifiers()) - set(fragments)
    return template.substitute(
        {name: definition(name) for name in unresolved_names} | fragments
    )
