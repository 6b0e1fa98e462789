"""Jobs that build a clean corpus from delivered files and raw scrapes, and audit the cleaning."""
