"""Entry point for `python -m pricetrail` and spark-submit."""

from pricetrail.cli import main

raise SystemExit(main())
