"""Query-level jobs over the corpus and log tables, each a function of (spark, base_dir)."""
