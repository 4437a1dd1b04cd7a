"""Entry point for ``python -m firmatlas`` and ``spark-submit``."""

from firmatlas.cli import main

raise SystemExit(main())
