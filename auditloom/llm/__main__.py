from auditloom.cli import main
from auditloom.registry import get_area_queries

raise SystemExit(main(queries=get_area_queries("llm")))
