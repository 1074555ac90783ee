"""DataFrame -> DataFrame operators: dedupe, clean, enrich, roll up, features, profile, rank."""
