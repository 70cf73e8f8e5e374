"""What each query returns, stated independently in plain DuckDB SQL; the tests compare the two.

A file is named after the query function that it describes and reads the standard tables by name.
``${name}`` stands for the text of another file, here or in ``shared``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def has_sql(query_name: str) -> bool:
    """Whether the query's result can be stated exactly."""
    return (_SQL_DIR / f"{query_name}.sql").exists()


def load_sql(name: str) -> str:
    """The complete statement in the named file."""
    path = (
        _SQL_DIR / f"{name}.sql"
        if has_sql(name)
        else _SQL_DIR / "shared" / f"{name}.sql"
    )
    text = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda include: load_sql(include[1]), text)
