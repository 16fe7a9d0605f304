"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each package stores them in its `sql` folder, one file per result. They favor clarity over
scalability, and the tests compare the Spark jobs against them. A file declares its dependencies
in a `-- uses:` line.
"""

from __future__ import annotations

import re
from pathlib import Path


class SqlSpecs:
    """Registry of the SQL files in the library and any extra folders, indexed by name."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._files = {
            path.stem: path for folder in folders for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a query over views named after the feeds, with its dependencies inlined as CTEs."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._files[cte].read_text()})"
            for cte in self._in_build_order(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _in_build_order(self, name: str) -> list[str]:
        lines = re.findall(
            r"^-- uses: (.*)$", self._files[name].read_text(), re.MULTILINE
        )
        dependencies = (
            cte
            for line in lines
            for dep in line.split(", ")
            for cte in self._in_build_order(dep)
        )
        return [*dict.fromkeys(dependencies), name]
