"""SQL for DuckDB stating what some jobs return, used to test them.

Each ``<query>.sql`` file reads the raw tables as views named app_log, page_codes, member_days
and goal_missions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_query(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
