"""Reference implementations of the jobs in DuckDB SQL, loaded from the ``sql`` directory.

The SQL defines each job's expected output as directly as possible, without regard for scale, and the tests compare
the jobs against it. Each file defines the relation it is named after. Its first line may declare dependencies as
``-- uses: one, another``.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


class SqlDefinitions:
    """Registry of the bundled SQL definitions and any found in ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path):
        sql_dirs = (Path(__file__).with_name("sql"), *extra_dirs)
        self._texts = {
            file.stem: file.read_text("utf-8")
            for sql_dir in sql_dirs
            for file in sql_dir.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query for the named relation, with its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{self._texts[cte]})"
            for cte in self._needed(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _needed(self, name: str) -> list[str]:
        first_line = self._texts[name].partition("\n")[0]
        deps = (
            first_line.removeprefix(_USES_DIRECTIVE).split(",")
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        return list(
            dict.fromkeys(
                [
                    *(
                        relation
                        for dep in deps
                        for relation in self._needed(dep.strip())
                    ),
                    name,
                ]
            )
        )
