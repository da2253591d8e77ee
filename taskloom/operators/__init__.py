"""DataFrame operators that clean, enrich and summarise task records."""
