"""Reference SQL shipped beside the queries.

Some queries come with `<query>.sql`, in the package that builds them, which
states the same result for a second engine such as DuckDB over the same
source tables registered as views under their names.  `{{name}}` in a file
stands for the text of `name.sql`, as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("depotally.plans", "depotally.streaming")


def _file(name: str):
    for pkg in _PACKAGES:
        path = resources.files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path
    raise FileNotFoundError(f"no reference SQL named {name}")


def reference_sql(name: str) -> str:
    text = _file(name).read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text)


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for pkg in _PACKAGES for p in resources.files(pkg).iterdir()
                  if p.name.endswith(".sql"))
