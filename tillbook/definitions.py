"""Reference implementations of the jobs in plain DuckDB SQL.

Each definition is stored next to its job as `<job>.sql` and favors clarity over scalability. Tests
compare the job's output against it. Definitions may use the relations in `common_relations.sql`
and the macros below.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# `$x` is the macro argument, which must not contain parentheses. A macro may use those below it.
_SQL_MACROS = {
    "without_missing": (
        "(SELECT if(COLUMNS(*)::VARCHAR IN ('', 'NaN', 'nan'), NULL, COLUMNS(*)) FROM $x)"
    ),
    "instant_of": (
        r"if(regexp_full_match($x, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')"
        " AND $x >= '0001', try_cast($x AS TIMESTAMP), NULL)"
    ),
    "rate_of": "if(is_decimal($x), nullif(try_cast($x AS DOUBLE), 0), NULL)",
    "is_decimal": r"regexp_full_match($x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')",
    "rounded": "coalesce(cents_of($x)::VARCHAR::DOUBLE, $x)",
    "cents_of": "if(abs($x) < 0.001, 0, try_cast(($x)::VARCHAR AS DECIMAL(38, 2)))",
}


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's expanded reference query over the input tables, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return expand_sql(sql_path.read_text()) if sql_path.exists() else None


def expand_sql(query: str) -> str:
    """Prepend the common relations to a SELECT query and expand the macros."""
    common_sql = Path(__file__).with_name("common_relations.sql").read_text()
    sql = f"{common_sql}SELECT * FROM (\n{query}\n)"
    for name, template in _SQL_MACROS.items():
        for call in set(re.findall(rf"\b{name}\([^()]*\)", sql)):
            sql = sql.replace(call, template.replace("$x", call[len(name) + 1 : -1]))
    return sql
