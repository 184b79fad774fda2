"""DataFrame-to-DataFrame operators: ranking, labels, entities, vocabularies, metrics and models."""
