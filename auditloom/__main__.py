from auditloom.cli import main

raise SystemExit(main())
